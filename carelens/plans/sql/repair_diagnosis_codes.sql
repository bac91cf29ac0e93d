-- Codes on the claims that the valid list does not hold, each with the nearest valid code.
WITH parts AS (SELECT unnest(list_distinct(string_split(diagnosis_codes, '^'))) AS piece FROM proc_claims),
counts AS (SELECT piece, count(*) AS n FROM parts WHERE piece <> '' GROUP BY piece),
unknown AS (
  SELECT piece, n, upper(regexp_replace(piece, '[^A-Za-z0-9]', '', 'g')) AS word FROM counts WHERE piece NOT IN (SELECT code FROM icd_codes)
),
ranked AS (
  SELECT u.piece, u.n, i.code, levenshtein(u.word, i.code) AS edits,
    row_number() OVER (PARTITION BY u.piece ORDER BY levenshtein(u.word, i.code), coalesce(k.n, 0) DESC, i.code) AS place
  FROM unknown u CROSS JOIN icd_codes i LEFT JOIN counts k ON k.piece = i.code
)
SELECT piece AS diagnosis_code, n AS claim_rows, code AS suggested_code, edits FROM ranked WHERE place = 1
