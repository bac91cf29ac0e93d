-- Inpatient and SNF claims chained into episodes split by gaps over three days.
WITH c AS (
  SELECT claim_id, min(struct_pack(mbi := mbi, f := clm_from_dt, t := clm_thru_dt, k := claim_type_w_ed)) AS r
  FROM stay_claims WHERE claim_type_w_ed IN ('Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim', 'Medicare Inpatient Claim') AND mbi IS NOT NULL AND clm_thru_dt IS NOT NULL
  GROUP BY claim_id
), u AS (
  SELECT claim_id, r.mbi AS mbi, r.f AS f, r.t AS t, r.k AS k FROM c
), o AS (
  SELECT *, max(t) OVER (PARTITION BY mbi ORDER BY f, claim_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM u
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR f - prev > 3 THEN 1 ELSE 0 END) OVER (
    PARTITION BY mbi ORDER BY f, claim_id ROWS UNBOUNDED PRECEDING) AS ep
  FROM o
)
SELECT mbi, CAST(ep AS INTEGER) AS episode_no, min(f) AS episode_from, max(t) AS episode_thru,
  CAST(count(*) AS BIGINT) AS claims, CAST(count(*) FILTER (WHERE k = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim') AS BIGINT) AS snf_claims
FROM g GROUP BY mbi, ep
