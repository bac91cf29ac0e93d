-- Rows of members on the eligibility list.
SELECT * FROM stay_claims WHERE mbi IN (SELECT mbi FROM eligibility WHERE mbi IS NOT NULL)
