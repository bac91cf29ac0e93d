-- Rows of members with at least two distinct claim ids.
SELECT * FROM stay_claims WHERE mbi IN (
  SELECT mbi FROM stay_claims WHERE mbi IS NOT NULL GROUP BY mbi HAVING count(DISTINCT claim_id) >= 2)
