-- Rows starting inside a span of the member, bounds inclusive, NULL end open.
SELECT * FROM stay_claims c WHERE EXISTS (
  SELECT 1 FROM eligibility e WHERE e.mbi = c.mbi AND e.eligible_from <= c.clm_from_dt
    AND (e.eligible_thru IS NULL OR c.clm_from_dt <= e.eligible_thru))
