-- Provider name split at the first space.
SELECT row_seq,
  CASE WHEN strpos(provider_name, ' ') > 0 THEN substr(provider_name, 1, strpos(provider_name, ' ') - 1) ELSE provider_name END AS provider_first_name,
  CASE WHEN strpos(provider_name, ' ') > 0 THEN substr(provider_name, strpos(provider_name, ' ') + 1) END AS provider_last_name
FROM patient_roster
