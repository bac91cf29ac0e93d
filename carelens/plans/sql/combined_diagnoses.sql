-- Diagnosis fields joined, commas squeezed, spaces removed, distinct tokens sorted.
SELECT row_seq,
  CASE WHEN j IS NULL THEN NULL ELSE array_to_string(list_sort(list_distinct(string_split(replace(regexp_replace(j, ',+', ',', 'g'), ' ', ''), ','))), ', ') END AS combined_diagnoses
FROM (SELECT row_seq, dx1 || ',' || dx2 || ',' || dx3 || ',' || dx4 || ',' || dx_last_visit AS j FROM patient_roster)
