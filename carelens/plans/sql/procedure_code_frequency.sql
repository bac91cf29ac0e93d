-- Claim rows per non-NULL procedure code.
SELECT procedure_code, CAST(count(*) AS BIGINT) AS claim_count
FROM proc_claims WHERE procedure_code IS NOT NULL GROUP BY procedure_code
