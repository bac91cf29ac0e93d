-- Claims per date.
SELECT date AS claim_date, CAST(count(*) AS BIGINT) AS total_claims FROM bi_claims GROUP BY date
