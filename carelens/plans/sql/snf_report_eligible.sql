-- Report measures after the eligibility pre-filters.
WITH f1 AS (
  SELECT * FROM stay_claims WHERE mbi IN (
    SELECT mbi FROM stay_claims WHERE mbi IS NOT NULL GROUP BY mbi HAVING count(DISTINCT claim_id) >= 2)
), f2 AS (
  SELECT * FROM f1 WHERE mbi IN (SELECT mbi FROM eligibility WHERE mbi IS NOT NULL)
), f3 AS (
  SELECT * FROM f2 c WHERE EXISTS (
    SELECT 1 FROM eligibility e WHERE e.mbi = c.mbi AND e.eligible_from <= c.clm_from_dt
      AND (e.eligible_thru IS NULL OR c.clm_from_dt <= e.eligible_thru))
),
snf AS (SELECT * FROM f3 WHERE claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim' AND mbi IS NOT NULL),
ip AS (SELECT * FROM f3 WHERE claim_type_w_ed = 'Medicare Inpatient Claim' AND mbi IS NOT NULL),
pairs AS (
  SELECT s.mbi, s.clm_from_dt AS s_from, s.clm_thru_dt AS s_thru, i.clm_thru_dt AS i_thru,
    CAST(s.clm_from_dt - i.clm_thru_dt AS INTEGER) AS gap_days
  FROM snf s JOIN ip i ON s.mbi = i.mbi
),
d AS (SELECT count(DISTINCT mbi) AS n FROM pairs WHERE gap_days <= 3),
r AS (SELECT count(DISTINCT mbi) AS n FROM pairs WHERE CAST(i_thru - s_from AS INTEGER) = 30),
a AS (SELECT avg(CAST(s_thru - s_from AS DOUBLE)) AS v FROM pairs WHERE gap_days <= 3 AND s_thru IS NOT NULL)
SELECT CAST(d.n AS BIGINT) AS discharged_patients, CAST(r.n AS BIGINT) AS readmitted_patients,
  CASE WHEN d.n = 0 THEN NULL ELSE round_even(100.0 * r.n / d.n, 2) END AS readmission_rate,
  a.v AS avg_snf_length_of_stay
FROM d, r, a
