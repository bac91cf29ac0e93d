-- Lowest row_seq per exact MRN, NULLs as one group.
SELECT row_seq, mrn FROM (
  SELECT row_seq, mrn, row_number() OVER (PARTITION BY mrn ORDER BY row_seq) AS rn FROM patient_roster
) WHERE rn = 1
