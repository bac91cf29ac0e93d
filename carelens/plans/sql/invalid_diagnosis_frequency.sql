-- Claim rows per principal diagnosis text not on the valid list.
WITH p AS (
  SELECT CASE WHEN diagnosis_codes IS NULL THEN NULL WHEN strpos(diagnosis_codes, '^') = 0 THEN diagnosis_codes
              ELSE substr(diagnosis_codes, 1, strpos(diagnosis_codes, '^') - 1) END AS code
  FROM proc_claims
)
SELECT code AS principal_diagnosis_code, CAST(count(*) AS BIGINT) AS claim_count
FROM p WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM icd_codes WHERE code IS NOT NULL) GROUP BY code
