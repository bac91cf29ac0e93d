-- Distinct discharged members per shared provider.
WITH snf AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim' AND mbi IS NOT NULL),
ip AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Inpatient Claim' AND mbi IS NOT NULL),
pairs AS (
  SELECT s.mbi, s.claim_id AS snf_claim_id, i.claim_id AS ip_claim_id, s.pcp_npi AS s_pcp, i.pcp_npi AS i_pcp,
    s.clm_from_dt AS s_from, s.clm_thru_dt AS s_thru, i.clm_thru_dt AS i_thru,
    CAST(s.clm_from_dt - i.clm_thru_dt AS INTEGER) AS gap_days
  FROM snf s JOIN ip i ON s.mbi = i.mbi
)
SELECT s_pcp AS pcp_npi, CAST(count(DISTINCT mbi) AS BIGINT) AS discharged_patients
FROM pairs WHERE s_pcp = i_pcp AND gap_days <= 3 GROUP BY s_pcp
