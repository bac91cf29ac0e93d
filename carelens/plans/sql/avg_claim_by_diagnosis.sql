-- Mean non-NULL amount per diagnosis code.
SELECT diagnosis_code, CAST(avg(amount) AS DOUBLE) AS avg_claim_amount FROM bi_claims GROUP BY diagnosis_code
