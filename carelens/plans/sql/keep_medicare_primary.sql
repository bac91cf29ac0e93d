-- Rows whose primary payer is NULL or starts with medicare, ignoring case.
SELECT row_seq, primary_insurance FROM patient_roster
WHERE primary_insurance IS NULL OR starts_with(lower(primary_insurance), 'medicare')
