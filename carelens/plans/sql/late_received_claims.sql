-- Claim rows received more than 45 days after the repaired service date.
WITH d AS (
  SELECT claim_id, patient_id,
    CASE WHEN regexp_full_match(date_service, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date_service, '%Y/%d/%m') AS DATE) END AS s,
    CASE WHEN regexp_full_match(spill_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(spill_date, '%Y/%d/%m') AS DATE) END AS sp,
    CASE WHEN regexp_full_match(date_received, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date_received, '%Y/%d/%m') AS DATE) END AS r
  FROM proc_claims
)
SELECT claim_id, patient_id, coalesce(s, sp) AS service_date, r AS received_date,
  CAST(r - coalesce(s, sp) AS INTEGER) AS days_late
FROM d WHERE r - coalesce(s, sp) > 45
