-- Lowest provider email matching the split name, ignoring case and trailing spaces.
WITH s AS (
  SELECT row_seq,
    CASE WHEN strpos(provider_name, ' ') > 0 THEN substr(provider_name, 1, strpos(provider_name, ' ') - 1) ELSE provider_name END AS f,
    CASE WHEN strpos(provider_name, ' ') > 0 THEN substr(provider_name, strpos(provider_name, ' ') + 1) END AS l
  FROM patient_roster
), pe AS (
  SELECT lower(rtrim(first_name, ' ')) AS f, lower(rtrim(last_name, ' ')) AS l, min(email) AS e
  FROM provider_directory GROUP BY 1, 2
)
SELECT s.row_seq, pe.e AS provider_email
FROM s LEFT JOIN pe ON lower(rtrim(s.f, ' ')) = pe.f AND lower(rtrim(s.l, ' ')) = pe.l
