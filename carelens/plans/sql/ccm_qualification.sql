-- CCM codes among each row's combined diagnoses, flagged at two or more.
WITH c AS (
  SELECT row_seq,
    CASE WHEN j IS NULL THEN NULL ELSE array_to_string(list_sort(list_distinct(string_split(replace(regexp_replace(j, ',+', ',', 'g'), ' ', ''), ','))), ', ') END AS cd
  FROM (SELECT row_seq, dx1 || ',' || dx2 || ',' || dx3 || ',' || dx4 || ',' || dx_last_visit AS j FROM patient_roster)
), t AS (
  SELECT DISTINCT row_seq, unnest(string_split(cd, ', ')) AS code FROM c WHERE cd IS NOT NULL
), m AS (
  SELECT row_seq, string_agg(code, ', ' ORDER BY code) AS f FROM t
  WHERE code IN (SELECT code FROM program_codes WHERE list_name = 'CCM') GROUP BY row_seq
)
SELECT c.row_seq, m.f AS ccm_filtered_diagnoses, CASE WHEN contains(m.f, ',') THEN 'CCM' END AS ccm_qualified
FROM c LEFT JOIN m ON c.row_seq = m.row_seq
