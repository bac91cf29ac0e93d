-- Patients left-joined to their claims.
SELECT p.patient_id, p.patient_name, p.age, p.gender, c.claim_id, c.diagnosis_code, c.procedure_code,
  c.amount AS claim_amount, c.date AS claim_date
FROM bi_patients p LEFT JOIN bi_claims c ON c.patient_id = p.patient_id
