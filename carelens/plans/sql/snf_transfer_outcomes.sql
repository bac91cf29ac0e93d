-- Hospital-to-SNF transfers (SNF start 0-3 days after the inpatient end), each with whether another
-- inpatient claim of the member starts 0-30 days after the SNF end;
-- NULL if none did and the data end before those 30 days do.
WITH base AS (SELECT * FROM stay_claims WHERE mbi IS NOT NULL AND clm_from_dt IS NOT NULL AND clm_thru_dt IS NOT NULL),
ip AS (
  SELECT DISTINCT mbi, claim_id AS ip_claim_id, clm_from_dt AS ip_from, clm_thru_dt AS ip_thru
  FROM base WHERE claim_type_w_ed = 'Medicare Inpatient Claim'
),
snf AS (
  SELECT DISTINCT mbi, claim_id AS snf_claim_id, clm_from_dt AS snf_from, clm_thru_dt AS snf_thru
  FROM base WHERE claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim'
),
pairs AS (
  SELECT i.mbi, i.ip_claim_id, i.ip_from, i.ip_thru, s.snf_claim_id, s.snf_from, s.snf_thru
  FROM ip i JOIN snf s ON i.mbi = s.mbi AND s.snf_from - i.ip_thru BETWEEN 0 AND 3
)
SELECT p.*, CASE WHEN EXISTS (
  SELECT 1 FROM stay_claims x
  WHERE x.claim_type_w_ed = 'Medicare Inpatient Claim' AND x.mbi = p.mbi AND x.claim_id <> p.ip_claim_id
    AND x.clm_from_dt - p.snf_thru BETWEEN 0 AND 30
) THEN true WHEN p.snf_thru + 30 <= (SELECT max(clm_from_dt) FROM stay_claims WHERE claim_type_w_ed = 'Medicare Inpatient Claim') THEN false END AS readmitted
FROM pairs p
