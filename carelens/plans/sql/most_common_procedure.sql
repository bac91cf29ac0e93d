-- Most frequent non-NULL procedure code, lower code on ties.
SELECT procedure_code, CAST(count(*) AS BIGINT) AS count_procedure_code
FROM proc_claims WHERE procedure_code IS NOT NULL
GROUP BY procedure_code ORDER BY count(*) DESC, procedure_code LIMIT 1
