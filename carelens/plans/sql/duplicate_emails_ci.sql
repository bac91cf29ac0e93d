-- Emails on two or more rows, ignoring case and trailing spaces.
SELECT min(email) AS email, CAST(count(*) AS BIGINT) AS duplicate_count
FROM patient_roster WHERE email IS NOT NULL AND rtrim(email, ' ') <> ''
GROUP BY lower(rtrim(email, ' ')) HAVING count(*) > 1
