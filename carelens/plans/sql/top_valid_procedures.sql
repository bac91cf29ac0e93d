-- Five most frequent valid procedure codes, counting (claim row, list row) pairs.
WITH pairs AS (
  SELECT c.procedure_code, count(*) AS n
  FROM proc_claims c JOIN cpt_codes v ON c.procedure_code = v.code
  GROUP BY c.procedure_code
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, procedure_code) AS INTEGER) AS rank,
       procedure_code, CAST(n AS BIGINT) AS count_procedure_code
FROM pairs
ORDER BY n DESC, procedure_code
LIMIT 5
