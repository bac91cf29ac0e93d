-- Chain-ladder estimate at 2024-12-31 from the whole triangle of months and lags.
WITH d AS (
  SELECT
    coalesce(
      CASE WHEN regexp_full_match(date_service, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date_service, '%Y/%d/%m') AS DATE) END,
      CASE WHEN regexp_full_match(spill_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(spill_date, '%Y/%d/%m') AS DATE) END) AS s,
    CASE WHEN regexp_full_match(date_received, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date_received, '%Y/%d/%m') AS DATE) END AS r
  FROM proc_claims
), known AS (
  SELECT CAST(date_trunc('month', s) AS DATE) AS m, date_diff('month', s, r) AS lag, date_diff('month', s, DATE '2024-12-31') AS age
  FROM d WHERE s <= r AND r <= DATE '2024-12-31'
), months AS (SELECT m, age, count(*) AS received FROM known GROUP BY ALL),
triangle AS (
  SELECT months.m, months.age, k, count(*) FILTER (lag <= k) AS now, count(*) FILTER (lag <= k + 1) AS next
  FROM months, range((SELECT max(age) FROM months)) ks(k), known WHERE known.m = months.m AND months.age > k GROUP BY ALL
), factors AS (SELECT k, CASE WHEN sum(now) = 0 THEN 1 ELSE sum(next) / sum(now) END AS f FROM triangle GROUP BY k)
SELECT m AS service_month, received AS received_claims,
       received * coalesce((SELECT product(f) FROM factors WHERE k >= age), 1) AS expected_claims,
       received * coalesce((SELECT product(f) FROM factors WHERE k >= age), 1) - received AS outstanding_claims
FROM months
