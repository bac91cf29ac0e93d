-- Claim ids whose rows differ in content.
WITH v AS (
  SELECT claim_id, patient_id, diagnosis_codes, procedure_code, date_service, date_received, spill_date, count(*) AS n
  FROM proc_claims WHERE claim_id IS NOT NULL
  GROUP BY ALL
)
SELECT claim_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS versions
FROM v GROUP BY claim_id HAVING count(*) > 1
