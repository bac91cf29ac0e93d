-- Five most frequent principal diagnoses that are on the valid list.
WITH p AS (
  SELECT CASE WHEN diagnosis_codes IS NULL THEN NULL
              WHEN strpos(diagnosis_codes, '^') = 0 THEN diagnosis_codes
              ELSE substr(diagnosis_codes, 1, strpos(diagnosis_codes, '^') - 1) END AS code
  FROM proc_claims
), m AS (
  SELECT code, count(*) AS n FROM p WHERE code IN (SELECT code FROM icd_codes) GROUP BY code
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, code) AS INTEGER) AS rank,
       code AS principal_diagnosis_code, CAST(n AS BIGINT) AS count_principal_diagnosis_code
FROM m ORDER BY n DESC, code LIMIT 5
