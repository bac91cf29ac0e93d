-- Claim pairs thirty days apart: inpatient end after SNF start, and SNF start after inpatient end of one provider.
WITH s AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim'),
i AS (SELECT * FROM stay_claims WHERE claim_type_w_ed = 'Medicare Inpatient Claim')
SELECT 'member' AS measure, s.mbi, NULL::BIGINT AS pcp_npi, s.claim_id AS snf_claim_id, i.claim_id AS ip_claim_id
FROM s JOIN i ON s.mbi = i.mbi AND i.clm_thru_dt - s.clm_from_dt = 30
UNION ALL
SELECT 'provider', s.mbi, s.pcp_npi, s.claim_id, i.claim_id
FROM s JOIN i ON s.mbi = i.mbi AND s.pcp_npi = i.pcp_npi AND s.clm_from_dt - i.clm_thru_dt = 30
