-- Drop listed tertiary payers, ignoring case; NULL and blank are kept.
SELECT row_seq, tertiary_insurance FROM patient_roster
WHERE tertiary_insurance IS NULL
   OR NOT (contains(lower(tertiary_insurance), 'tricare') OR contains(lower(tertiary_insurance), 'champva')
        OR contains(lower(tertiary_insurance), 'medicaid') OR contains(lower(tertiary_insurance), 'bcbs of south carolina'))
