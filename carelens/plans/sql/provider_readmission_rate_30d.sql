-- Thirty-day readmission after a hospital-to-SNF transfer in 2023, per provider of the index inpatient claim.
WITH snf AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim' AND mbi IS NOT NULL),
ip AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Inpatient Claim' AND mbi IS NOT NULL),
idx AS (
  SELECT i.mbi, i.claim_id AS i_claim, i.pcp_npi, s.clm_thru_dt AS s_thru FROM ip i JOIN snf s ON i.mbi = s.mbi
  WHERE year(i.clm_thru_dt) = 2023 AND s.clm_from_dt - i.clm_thru_dt BETWEEN 0 AND 3 AND i.pcp_npi IS NOT NULL
),
readm AS (
  SELECT DISTINCT idx.pcp_npi, idx.mbi FROM idx JOIN ip x ON x.mbi = idx.mbi
  WHERE x.claim_id <> idx.i_claim AND x.clm_from_dt - idx.s_thru BETWEEN 0 AND 30
),
d AS (SELECT pcp_npi, count(DISTINCT mbi) AS n FROM idx GROUP BY pcp_npi),
r AS (SELECT pcp_npi, count(*) AS n FROM readm GROUP BY pcp_npi)
SELECT d.pcp_npi, CAST(d.n AS BIGINT) AS discharged_members, CAST(coalesce(r.n, 0) AS BIGINT) AS readmitted_members,
  round_even(100.0 * coalesce(r.n, 0) / d.n, 2) AS readmission_rate
FROM d LEFT JOIN r ON d.pcp_npi = r.pcp_npi
