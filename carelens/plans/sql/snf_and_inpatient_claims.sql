-- SNF and inpatient rows by exact label, tagged by kind.
SELECT *, CASE WHEN claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim' THEN 'SNF' ELSE 'INPATIENT' END AS claim_kind
FROM stay_claims WHERE claim_type_w_ed IN ('Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim', 'Medicare Inpatient Claim')
