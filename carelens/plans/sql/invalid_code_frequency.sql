-- Claim rows per procedure code absent from the valid list.
SELECT procedure_code, CAST(count(*) AS BIGINT) AS claim_count
FROM proc_claims
WHERE procedure_code IS NOT NULL AND procedure_code NOT IN (SELECT code FROM cpt_codes WHERE code IS NOT NULL)
GROUP BY procedure_code
