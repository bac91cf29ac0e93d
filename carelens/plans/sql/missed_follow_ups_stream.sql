-- Inpatient discharges without another claim that starts within 14 days and ends later.
WITH discharges AS (
  SELECT mbi, claim_id, clm_thru_dt AS discharge_date, min(pcp_npi) AS pcp_npi FROM stay_claims
  WHERE claim_type_w_ed = 'Medicare Inpatient Claim' AND mbi IS NOT NULL AND clm_thru_dt <= DATE '2024-12-17'
  GROUP BY ALL
)
SELECT * FROM discharges d WHERE NOT EXISTS (
  SELECT 1 FROM stay_claims s WHERE s.mbi = d.mbi AND s.claim_id <> d.claim_id
    AND s.clm_from_dt <= d.discharge_date + 14 AND coalesce(s.clm_thru_dt, s.clm_from_dt) > d.discharge_date)
