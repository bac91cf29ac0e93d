-- Mailing list columns of the cleaned roster.
WITH x AS (
  SELECT DISTINCT lower(rtrim(mrn, ' ')) AS k FROM exclusions WHERE mrn IS NOT NULL
), r1 AS (
  SELECT * FROM patient_roster WHERE mrn IS NULL OR lower(rtrim(mrn, ' ')) NOT IN (SELECT k FROM x)
), r2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(mrn, ' ')) ORDER BY row_seq) AS rn FROM r1) WHERE rn = 1
), r3 AS (
  SELECT * FROM r2 WHERE primary_insurance IS NULL OR starts_with(lower(primary_insurance), 'medicare')
), r4 AS (
  SELECT * FROM r3 WHERE secondary_insurance IS NOT NULL AND NOT (contains(lower(secondary_insurance), 'tricare') OR contains(lower(secondary_insurance), 'champva') OR contains(lower(secondary_insurance), 'medicaid') OR contains(lower(secondary_insurance), 'bcbs of south carolina'))
), dx AS (
  SELECT lower(rtrim(mrn, ' ')) AS k, string_agg(diagnosis, ', ' ORDER BY diagnosis) AS codes
  FROM patient_diagnoses WHERE mrn IS NOT NULL AND diagnosis IS NOT NULL GROUP BY 1
), r5 AS (
  SELECT r4.*, dx.codes AS diagnosis_codes FROM r4 LEFT JOIN dx ON lower(rtrim(r4.mrn, ' ')) = dx.k
)
SELECT upper(substr(first_name, 1, 1)) || lower(substr(first_name, 2)) AS first_name,
  upper(substr(last_name, 1, 1)) || lower(substr(last_name, 2)) AS last_name,
  address_line1, address_line2, city, state, zip
FROM r5 WHERE diagnosis_codes IS NULL OR contains(diagnosis_codes, ',')
