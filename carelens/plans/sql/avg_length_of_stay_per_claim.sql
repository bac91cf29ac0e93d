-- Mean length of qualifying SNF claims ending in 2023, each claim id once (its shortest qualifying row).
WITH snf AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim' AND mbi IS NOT NULL),
ip AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Inpatient Claim' AND mbi IS NOT NULL),
q AS (
  SELECT s.claim_id, min(CAST(s.clm_thru_dt - s.clm_from_dt AS DOUBLE)) AS len FROM snf s
  WHERE year(s.clm_thru_dt) = 2023 AND EXISTS (
    SELECT 1 FROM ip i WHERE i.mbi = s.mbi AND s.clm_from_dt - i.clm_thru_dt BETWEEN 0 AND 3)
  GROUP BY s.claim_id
)
SELECT CAST(count(*) AS BIGINT) AS snf_claims, avg(len) AS avg_length_of_stay FROM q
