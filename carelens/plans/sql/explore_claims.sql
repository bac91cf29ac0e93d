-- Claims left-joined to their patient.
SELECT c.claim_id, c.patient_id, c.provider_id, c.amount AS claim_amount, c.date AS claim_date, p.patient_name, p.age, p.gender
FROM bi_claims c LEFT JOIN bi_patients p ON c.patient_id = p.patient_id
