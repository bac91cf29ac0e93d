-- Percentage of claim rows without a procedure code; NULL for an empty table.
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE procedure_code IS NULL) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END
       AS percentage_null_procedure_codes
FROM proc_claims
