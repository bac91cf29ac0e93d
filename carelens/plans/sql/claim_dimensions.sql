-- Claim fields with reporting names.
SELECT claim_id, patient_id, provider_id, diagnosis_code, procedure_code, amount AS claim_amount, date AS claim_date FROM bi_claims
