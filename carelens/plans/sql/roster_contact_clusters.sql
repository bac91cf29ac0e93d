-- Connected groups of rows sharing a trimmed MRN or a trimmed, lower-cased email.
WITH RECURSIVE k AS (
  SELECT row_seq, 'm:' || trim(mrn, ' ') AS key FROM patient_roster WHERE mrn IS NOT NULL AND trim(mrn, ' ') <> ''
  UNION ALL
  SELECT row_seq, 'e:' || lower(trim(email, ' ')) FROM patient_roster WHERE email IS NOT NULL AND trim(email, ' ') <> ''
), e AS (
  SELECT DISTINCT a.row_seq AS x, b.row_seq AS y FROM k a JOIN k b ON a.key = b.key
), reach(x, y) AS (
  SELECT row_seq, row_seq FROM patient_roster
  UNION
  SELECT r.x, e.y FROM reach r JOIN e ON r.y = e.x
)
SELECT x AS row_seq, min(y) AS cluster_id, CAST(count(*) AS BIGINT) AS cluster_size FROM reach GROUP BY x
