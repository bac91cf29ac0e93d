-- Emails on two or more rows, exact text.
SELECT email, CAST(count(*) AS BIGINT) AS duplicate_count
FROM patient_roster WHERE email IS NOT NULL AND email <> ''
GROUP BY email HAVING count(*) > 1
