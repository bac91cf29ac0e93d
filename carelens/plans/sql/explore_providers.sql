-- Providers left-joined to their claims.
SELECT d.provider_id, d.name AS provider_name, c.claim_id, c.amount AS claim_amount, c.date AS claim_date
FROM provider_directory d LEFT JOIN bi_claims c ON c.provider_id = d.provider_id
