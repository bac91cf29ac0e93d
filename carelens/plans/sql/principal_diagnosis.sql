-- Principal diagnosis per claim row and whether it is listed.
WITH p AS (
  SELECT claim_id,
         CASE WHEN diagnosis_codes IS NULL THEN NULL
              WHEN strpos(diagnosis_codes, '^') = 0 THEN diagnosis_codes
              ELSE substr(diagnosis_codes, 1, strpos(diagnosis_codes, '^') - 1) END AS code
  FROM proc_claims
)
SELECT claim_id, code AS principal_diagnosis_code,
       CASE WHEN code IS NULL THEN NULL ELSE code IN (SELECT code FROM icd_codes) END AS is_valid
FROM p
