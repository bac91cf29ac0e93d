-- Data-dictionary violations of the claims extract.
WITH d AS (
  SELECT *,
    regexp_full_match(date_service, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(date_service, '%Y/%d/%m') IS NOT NULL AS s_ok,
    regexp_full_match(date_received, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(date_received, '%Y/%d/%m') IS NOT NULL AS r_ok
  FROM proc_claims
), n AS (SELECT count(*) AS row_count FROM proc_claims),
dup AS (
  SELECT coalesce(sum(k), 0) AS v FROM (
    SELECT count(*) AS k FROM proc_claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)
)
SELECT column_name, rule, CAST(violations AS BIGINT) AS violations, CAST((SELECT row_count FROM n) AS BIGINT) AS row_count FROM (
  SELECT 'patient_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE patient_id IS NULL) AS violations FROM d
  UNION ALL SELECT 'claim_id', 'not_null', count(*) FILTER (WHERE claim_id IS NULL) FROM d
  UNION ALL SELECT 'claim_id', 'unique', (SELECT v FROM dup)
  UNION ALL SELECT 'procedure_code', 'not_null', count(*) FILTER (WHERE procedure_code IS NULL) FROM d
  UNION ALL SELECT 'date_service', 'not_null', count(*) FILTER (WHERE date_service IS NULL) FROM d
  UNION ALL SELECT 'date_service', 'is_date', count(*) FILTER (WHERE date_service IS NOT NULL AND NOT coalesce(s_ok, false)) FROM d
  UNION ALL SELECT 'date_received', 'not_null', count(*) FILTER (WHERE date_received IS NULL) FROM d
  UNION ALL SELECT 'date_received', 'is_date', count(*) FILTER (WHERE date_received IS NOT NULL AND NOT coalesce(r_ok, false)) FROM d
)
