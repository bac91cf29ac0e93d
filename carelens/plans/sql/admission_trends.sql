-- Distinct inpatient claims per provider and month of 2023.
SELECT pcp_npi, CAST(date_trunc('month', clm_from_dt) AS DATE) AS admit_month,
  CAST(count(DISTINCT claim_id) AS BIGINT) AS admissions
FROM stay_claims WHERE claim_type_w_ed = 'Medicare Inpatient Claim' AND year(clm_from_dt) = 2023
GROUP BY 1, 2
