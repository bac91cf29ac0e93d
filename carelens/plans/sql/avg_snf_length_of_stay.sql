-- Mean SNF length over discharge pairs.
WITH snf AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim' AND mbi IS NOT NULL),
ip AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Inpatient Claim' AND mbi IS NOT NULL),
pairs AS (
  SELECT s.mbi, s.claim_id AS snf_claim_id, i.claim_id AS ip_claim_id, s.pcp_npi AS s_pcp, i.pcp_npi AS i_pcp,
    s.clm_from_dt AS s_from, s.clm_thru_dt AS s_thru, i.clm_thru_dt AS i_thru,
    CAST(s.clm_from_dt - i.clm_thru_dt AS INTEGER) AS gap_days
  FROM snf s JOIN ip i ON s.mbi = i.mbi
),
d AS (SELECT count(DISTINCT mbi) AS n FROM pairs WHERE gap_days <= 3),
r AS (SELECT count(DISTINCT mbi) AS n FROM pairs WHERE CAST(i_thru - s_from AS INTEGER) = 30),
a AS (SELECT avg(CAST(s_thru - s_from AS DOUBLE)) AS v FROM pairs WHERE gap_days <= 3 AND s_thru IS NOT NULL)
SELECT a.v AS avg_snf_length_of_stay FROM a
