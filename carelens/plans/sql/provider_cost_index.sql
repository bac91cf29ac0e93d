-- Provider amounts against the mean amount of each claim's diagnosis.
WITH c AS (
  SELECT provider_id, amount, avg(amount::DOUBLE) OVER (PARTITION BY diagnosis_code) AS expected
  FROM bi_claims WHERE provider_id IS NOT NULL AND diagnosis_code IS NOT NULL AND amount IS NOT NULL
)
SELECT provider_id, any_value(name) AS provider_name, count(*) AS claims_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       sum(expected) AS expected_amount, sum(amount)::DOUBLE / nullif(sum(expected), 0) AS cost_index
FROM c LEFT JOIN provider_directory USING (provider_id) GROUP BY provider_id
