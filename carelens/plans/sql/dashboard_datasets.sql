-- The four tiles in long form.
SELECT 'avg_claim_by_diagnosis' AS tile, diagnosis_code AS label, CAST(avg(amount) AS DOUBLE) AS value FROM bi_claims GROUP BY diagnosis_code
UNION ALL SELECT 'patient_age_distribution', CAST(age AS VARCHAR), CAST(count(*) AS DOUBLE) FROM bi_patients GROUP BY age
UNION ALL SELECT 'claims_over_time', strftime(date, '%Y-%m-%d'), CAST(count(*) AS DOUBLE) FROM bi_claims GROUP BY date
UNION ALL SELECT 'claims_by_provider', d.name, CAST(count(*) AS DOUBLE)
  FROM bi_claims c LEFT JOIN provider_directory d ON c.provider_id = d.provider_id GROUP BY d.name
