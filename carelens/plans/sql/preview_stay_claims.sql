-- First five rows by claim id, then the other columns, NULLs first.
SELECT * FROM stay_claims
ORDER BY claim_id ASC NULLS FIRST, mbi ASC NULLS FIRST, claim_type_w_ed ASC NULLS FIRST,
  clm_from_dt ASC NULLS FIRST, clm_thru_dt ASC NULLS FIRST, pcp_npi ASC NULLS FIRST
LIMIT 5
