-- Enrollment rule: drop NULL, empty or listed secondary payers, exact text.
SELECT row_seq, secondary_insurance FROM patient_roster
WHERE secondary_insurance IS NOT NULL AND secondary_insurance <> ''
  AND NOT (contains(secondary_insurance, 'TRICARE') OR contains(secondary_insurance, 'ChampVA')
        OR contains(secondary_insurance, 'MEDICAID') OR contains(secondary_insurance, 'BLUE CROSS BLUE SHIELD SC'))
