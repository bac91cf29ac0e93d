-- Provider email and signature by exact full name; lowest email, then signature, NULLs first.
WITH r AS (
  SELECT row_seq, provider_first_name || ' ' || provider_last_name AS provider_full_name FROM patient_roster
), best AS (
  SELECT name, email, signature FROM (
    SELECT name, email, signature,
      row_number() OVER (PARTITION BY name ORDER BY email ASC NULLS FIRST, signature ASC NULLS FIRST) AS rn
    FROM provider_directory) WHERE rn = 1
)
SELECT r.row_seq, r.provider_full_name, best.email AS provider_email, best.signature AS provider_signature
FROM r LEFT JOIN best ON r.provider_full_name = best.name
