-- Claim rows on one of the five top valid procedure codes.
WITH pairs AS (
  SELECT c.procedure_code, count(*) AS n
  FROM proc_claims c JOIN cpt_codes v ON c.procedure_code = v.code
  GROUP BY c.procedure_code
), top5 AS (
  SELECT procedure_code FROM pairs ORDER BY n DESC, procedure_code LIMIT 5
)
SELECT patient_id, claim_id, procedure_code
FROM proc_claims WHERE procedure_code IN (SELECT procedure_code FROM top5)
