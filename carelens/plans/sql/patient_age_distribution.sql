-- Patients per exact age.
SELECT age, CAST(count(*) AS BIGINT) AS patient_count FROM bi_patients GROUP BY age
