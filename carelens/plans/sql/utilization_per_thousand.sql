-- Hospital and SNF claims per thousand covered members and month.
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
covered AS (
  SELECT DISTINCT mbi, CAST(unnest(generate_series(greatest(eligible_from, DATE '2022-01-01'), least(coalesce(eligible_thru, DATE '2024-12-31'), DATE '2024-12-31'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM eligibility WHERE eligible_thru IS NULL OR eligible_thru >= eligible_from
),
days AS (SELECT date_trunc('month', day) AS month, count(*) AS n FROM covered GROUP BY ALL),
claims AS (
  SELECT date_trunc('month', clm_from_dt) AS month, count(DISTINCT CASE WHEN claim_type_w_ed = 'Medicare Inpatient Claim' THEN claim_id END) AS ip,
    count(DISTINCT CASE WHEN claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim' THEN claim_id END) AS snf
  FROM stay_claims s JOIN covered c ON s.mbi = c.mbi AND s.clm_from_dt = c.day GROUP BY ALL
),
counted AS (
  SELECT m.month, coalesce(d.n, 0) / day(last_day(m.month)) AS member_months, coalesce(ip, 0) AS ip, coalesce(snf, 0) AS snf
  FROM months m LEFT JOIN days d ON d.month = m.month LEFT JOIN claims c ON c.month = m.month
)
SELECT month, member_months, ip AS inpatient_claims, snf AS snf_claims,
  ip * 1000.0 / nullif(member_months, 0) AS inpatient_per_thousand, snf * 1000.0 / nullif(member_months, 0) AS snf_per_thousand
FROM counted
