-- Share of nursing stays back in hospital by the days since they ended (product-limit estimate).
WITH snf AS (SELECT * FROM facility_history WHERE claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim' AND mbi IS NOT NULL),
ip AS (SELECT * FROM facility_history WHERE claim_type_w_ed = 'Medicare Inpatient Claim' AND mbi IS NOT NULL),
pairs AS (
  SELECT DISTINCT s.mbi, s.claim_id, s.clm_thru_dt, i.claim_id AS i_claim FROM ip i JOIN snf s ON i.mbi = s.mbi
  WHERE s.clm_from_dt - i.clm_thru_dt BETWEEN 0 AND 3 AND s.clm_thru_dt <= DATE '2024-12-31'
),
stays AS (
  SELECT p.mbi, p.claim_id, p.clm_thru_dt, min(x.clm_from_dt) AS back FROM pairs p
  LEFT JOIN ip x ON x.mbi = p.mbi AND x.claim_id <> p.i_claim AND x.clm_from_dt >= p.clm_thru_dt AND x.clm_from_dt <= DATE '2024-12-31'
  GROUP BY ALL
),
times AS (SELECT coalesce(back, DATE '2024-12-31') - clm_thru_dt AS days, back IS NOT NULL AS readmitted FROM stays),
events AS (
  SELECT e.days, (SELECT count(*) FROM times t WHERE t.days >= e.days) AS at_risk, count(*) AS readmitted FROM times e WHERE e.readmitted GROUP BY e.days
)
SELECT CAST(days AS INTEGER) AS days, at_risk, readmitted, 1 - product(1 - readmitted / at_risk) OVER (ORDER BY days) AS readmitted_share FROM events
