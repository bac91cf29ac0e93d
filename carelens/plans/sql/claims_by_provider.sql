-- Claims per provider name, unmatched claims under NULL.
SELECT d.name AS provider_name, CAST(count(*) AS BIGINT) AS claims_count
FROM bi_claims c LEFT JOIN provider_directory d ON c.provider_id = d.provider_id GROUP BY d.name
