-- Placeholder email for blank emails.
SELECT row_seq,
  CASE WHEN email IS NULL OR rtrim(email, ' ') = '' THEN 'mockdata+' || coalesce(mrn, '') || '@example.org' ELSE email END AS email
FROM patient_roster
