-- First character upper case, rest lower case.
SELECT row_seq,
  upper(substr(first_name, 1, 1)) || lower(substr(first_name, 2)) AS first_name,
  upper(substr(last_name, 1, 1)) || lower(substr(last_name, 2)) AS last_name
FROM patient_roster
