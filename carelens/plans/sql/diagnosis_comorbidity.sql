-- Pairs of valid diagnoses in one patient, with lift over independence.
WITH p AS (
  SELECT DISTINCT patient_id, code
  FROM (SELECT patient_id, unnest(string_split(diagnosis_codes, '^')) AS code FROM proc_claims) SEMI JOIN icd_codes USING (code)
  WHERE patient_id IS NOT NULL
), n AS (SELECT code, count(*) AS patients FROM p GROUP BY code),
pairs AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both
  FROM p a JOIN p b ON a.patient_id = b.patient_id AND a.code < b.code GROUP BY ALL
)
SELECT code_a, code_b, patients_both, a.patients AS patients_a, b.patients AS patients_b,
       patients_both * (SELECT count(DISTINCT patient_id) FROM p)::DOUBLE / (a.patients * b.patients) AS lift
FROM pairs JOIN n a ON a.code = code_a JOIN n b ON b.code = code_b
