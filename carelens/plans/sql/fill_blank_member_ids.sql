-- Blank member ids become N/A.
SELECT row_seq,
  CASE WHEN insurance_id IS NULL OR rtrim(insurance_id, ' ') = '' THEN 'N/A' ELSE insurance_id END AS insurance_id,
  CASE WHEN secondary_insurance_id IS NULL OR rtrim(secondary_insurance_id, ' ') = '' THEN 'N/A' ELSE secondary_insurance_id END AS secondary_insurance_id
FROM patient_roster
