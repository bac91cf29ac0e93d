-- Enrollment eligibility: exclusions, first row per MRN, blank MRNs, payer rules; exact text.
WITH r1 AS (
  SELECT * FROM patient_roster WHERE mrn IS NULL OR mrn NOT IN (SELECT mrn FROM exclusions WHERE mrn IS NOT NULL)
), r2 AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY mrn ORDER BY row_seq) AS rn FROM r1) WHERE rn = 1
), r3 AS (
  SELECT * FROM r2 WHERE mrn IS NOT NULL AND regexp_matches(mrn, '[^ ]')
)
SELECT row_seq, mrn, primary_insurance, secondary_insurance FROM r3
WHERE (primary_insurance IS NULL OR starts_with(primary_insurance, 'MEDICARE'))
  AND secondary_insurance IS NOT NULL AND secondary_insurance <> ''
  AND NOT (contains(secondary_insurance, 'TRICARE') OR contains(secondary_insurance, 'ChampVA')
        OR contains(secondary_insurance, 'MEDICAID') OR contains(secondary_insurance, 'BLUE CROSS BLUE SHIELD SC'))
