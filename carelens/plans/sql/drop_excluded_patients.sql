-- Roster rows whose MRN is not an exact non-NULL exclusion.
SELECT row_seq, mrn FROM patient_roster
WHERE mrn IS NULL OR mrn NOT IN (SELECT mrn FROM exclusions WHERE mrn IS NOT NULL)
