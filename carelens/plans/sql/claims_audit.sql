-- Every audit check as long rows (check_name, rank, code, value).
WITH pairs AS (
  SELECT c.procedure_code, count(*) AS n
  FROM proc_claims c JOIN cpt_codes v ON c.procedure_code = v.code GROUP BY c.procedure_code
), tp AS (
  SELECT procedure_code, n, row_number() OVER (ORDER BY n DESC, procedure_code) AS rk FROM pairs ORDER BY n DESC, procedure_code LIMIT 5
), pd AS (
  SELECT CASE WHEN diagnosis_codes IS NULL THEN NULL WHEN strpos(diagnosis_codes, '^') = 0 THEN diagnosis_codes
              ELSE substr(diagnosis_codes, 1, strpos(diagnosis_codes, '^') - 1) END AS code FROM proc_claims
), td AS (
  SELECT code, n, row_number() OVER (ORDER BY n DESC, code) AS rk FROM (
    SELECT code, count(*) AS n FROM pd WHERE code IN (SELECT code FROM icd_codes) GROUP BY code) ORDER BY n DESC, code LIMIT 5
), dt AS (
  SELECT claim_id,
    CASE WHEN regexp_full_match(date_service, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date_service, '%Y/%d/%m') AS DATE) END AS s,
    CASE WHEN regexp_full_match(date_received, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(date_received, '%Y/%d/%m') AS DATE) END AS r
  FROM proc_claims
), rb AS (
  SELECT claim_id, row_number() OVER (ORDER BY claim_id) AS rk FROM (SELECT DISTINCT claim_id FROM dt WHERE r < s)
), mc AS (
  SELECT procedure_code, count(*) AS n FROM proc_claims WHERE procedure_code IS NOT NULL
  GROUP BY procedure_code ORDER BY count(*) DESC, procedure_code LIMIT 1
)
SELECT 'top_valid_procedures' AS check_name, CAST(rk AS INTEGER) AS rank, CAST(procedure_code AS VARCHAR) AS code, CAST(n AS DOUBLE) AS value FROM tp
UNION ALL SELECT 'patients_with_top_procedures', 1, NULL,
  CAST((SELECT count(DISTINCT patient_id) FROM proc_claims WHERE procedure_code IN (SELECT procedure_code FROM tp)) AS DOUBLE)
UNION ALL SELECT 'top_valid_principal_diagnoses', CAST(rk AS INTEGER), code, CAST(n AS DOUBLE) FROM td
UNION ALL SELECT 'received_before_service', CAST(rk AS INTEGER), CAST(claim_id AS VARCHAR), NULL FROM rb
UNION ALL SELECT 'missing_procedure_pct', 1, NULL,
  (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE procedure_code IS NULL) * 100.0 / count(*) END FROM proc_claims)
UNION ALL SELECT 'most_common_procedure', 1, CAST(procedure_code AS VARCHAR), CAST(n AS DOUBLE) FROM mc
