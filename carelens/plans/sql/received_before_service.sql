-- Claim rows received strictly before their service date, strict yyyy/dd/MM dates.
WITH d AS (
  SELECT claim_id,
    CASE WHEN regexp_full_match(date_service, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date_service, '%Y/%d/%m') AS DATE) END AS s,
    CASE WHEN regexp_full_match(date_received, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date_received, '%Y/%d/%m') AS DATE) END AS r
  FROM proc_claims
)
SELECT claim_id FROM d WHERE r < s
