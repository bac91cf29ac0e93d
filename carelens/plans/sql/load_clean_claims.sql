-- Distinct typed claims, each with the names of its problems.
WITH d AS (
  SELECT DISTINCT claim_id, patient_id, diagnosis_codes, split_part(diagnosis_codes, '^', 1) AS principal_diagnosis_code, procedure_code,
    coalesce(
      CASE WHEN regexp_full_match(date_service, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date_service, '%Y/%d/%m') AS DATE) END,
      CASE WHEN regexp_full_match(spill_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(spill_date, '%Y/%d/%m') AS DATE) END) AS service_date,
    CASE WHEN regexp_full_match(date_received, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date_received, '%Y/%d/%m') AS DATE) END AS received_date
  FROM proc_claims
)
SELECT *, nullif(concat_ws(', ',
    CASE WHEN claim_id IN (SELECT claim_id FROM d GROUP BY claim_id HAVING count(*) > 1) THEN 'conflicting_claim_id' END,
    CASE WHEN principal_diagnosis_code NOT IN (SELECT code FROM icd_codes) THEN 'invalid_diagnosis' END,
    CASE WHEN procedure_code NOT IN (SELECT code FROM cpt_codes) THEN 'invalid_procedure' END,
    CASE WHEN procedure_code IS NULL THEN 'no_procedure' END,
    CASE WHEN received_date IS NULL THEN 'no_received_date' END,
    CASE WHEN service_date IS NULL THEN 'no_service_date' END,
    CASE WHEN received_date < service_date THEN 'received_before_service' END), '') AS problems
FROM d
