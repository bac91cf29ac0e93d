-- Roster rows whose MRN has a character other than a space.
SELECT row_seq, mrn FROM patient_roster WHERE mrn IS NOT NULL AND regexp_matches(mrn, '[^ ]')
