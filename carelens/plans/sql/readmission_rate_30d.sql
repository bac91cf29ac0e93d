-- Thirty-day readmission after a hospital-to-SNF transfer in 2023.
WITH snf AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim' AND mbi IS NOT NULL),
ip AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Inpatient Claim' AND mbi IS NOT NULL),
idx AS (
  SELECT i.mbi, i.claim_id AS i_claim, s.clm_thru_dt AS s_thru FROM ip i JOIN snf s ON i.mbi = s.mbi
  WHERE year(i.clm_thru_dt) = 2023 AND s.clm_from_dt - i.clm_thru_dt BETWEEN 0 AND 3
),
d AS (SELECT count(DISTINCT mbi) AS n FROM idx),
r AS (
  SELECT count(DISTINCT idx.mbi) AS n FROM idx JOIN ip x ON x.mbi = idx.mbi
  WHERE x.claim_id <> idx.i_claim AND x.clm_from_dt - idx.s_thru BETWEEN 0 AND 30
)
SELECT CAST(d.n AS BIGINT) AS discharged_members, CAST(r.n AS BIGINT) AS readmitted_members,
  CASE WHEN d.n = 0 THEN NULL ELSE round_even(100.0 * r.n / d.n, 2) END AS readmission_rate
FROM d, r
