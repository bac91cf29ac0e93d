-- Each MRN's non-NULL diagnoses joined in ascending order, repeats kept.
SELECT mrn, string_agg(diagnosis, ', ' ORDER BY diagnosis) AS diagnosis_codes, CAST(count(*) AS BIGINT) AS code_count
FROM patient_diagnoses WHERE mrn IS NOT NULL AND diagnosis IS NOT NULL GROUP BY mrn
