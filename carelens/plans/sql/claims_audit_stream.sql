-- Rows per procedure code (NULL its own row) and whether the code is listed.
SELECT procedure_code, CAST(count(*) AS BIGINT) AS claim_count,
  CASE WHEN procedure_code IS NULL THEN NULL ELSE procedure_code IN (SELECT code FROM cpt_codes WHERE code IS NOT NULL) END AS valid
FROM proc_claims GROUP BY procedure_code
