-- Top twenty providers by discharged members with their readmitted members.
WITH snf AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim' AND mbi IS NOT NULL),
ip AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Inpatient Claim' AND mbi IS NOT NULL),
pairs AS (
  SELECT s.mbi, s.claim_id AS snf_claim_id, i.claim_id AS ip_claim_id, s.pcp_npi AS s_pcp, i.pcp_npi AS i_pcp,
    s.clm_from_dt AS s_from, s.clm_thru_dt AS s_thru, i.clm_thru_dt AS i_thru,
    CAST(s.clm_from_dt - i.clm_thru_dt AS INTEGER) AS gap_days
  FROM snf s JOIN ip i ON s.mbi = i.mbi
),
pd AS (SELECT s_pcp AS pcp_npi, count(DISTINCT mbi) AS n FROM pairs WHERE s_pcp = i_pcp AND gap_days <= 3 GROUP BY s_pcp),
pr AS (SELECT s_pcp AS pcp_npi, count(DISTINCT mbi) AS n FROM pairs WHERE s_pcp = i_pcp AND gap_days = 30 GROUP BY s_pcp),
t AS (SELECT pcp_npi, n, row_number() OVER (ORDER BY n DESC, pcp_npi) AS rk FROM pd ORDER BY n DESC, pcp_npi LIMIT 20)
SELECT CAST(t.rk AS INTEGER) AS rank, t.pcp_npi, CAST(t.n AS BIGINT) AS discharged_patients,
  CAST(coalesce(pr.n, 0) AS BIGINT) AS readmitted_patients
FROM t LEFT JOIN pr ON t.pcp_npi = pr.pcp_npi
