-- Patients and claims of each valid diagnosis with all its more specific codes.
WITH listed AS (SELECT patient_id, claim_id, unnest(string_split(diagnosis_codes, '^')) AS member FROM proc_claims),
known AS (SELECT DISTINCT listed.* FROM listed JOIN icd_codes ON member = code),
family AS (SELECT i.code, m.code AS member FROM icd_codes i JOIN icd_codes m ON starts_with(m.code, i.code)),
parents AS (SELECT member, arg_max(code, length(code)) AS parent_code FROM family WHERE code <> member GROUP BY member),
counts AS (
  SELECT code, count(DISTINCT CASE WHEN member = code THEN patient_id END) AS own, count(DISTINCT patient_id) AS patients, count(DISTINCT claim_id) AS claims
  FROM family JOIN known USING (member) GROUP BY code
)
SELECT i.code, parent_code, coalesce(own, 0) AS own_patients, coalesce(patients, 0) AS family_patients, coalesce(claims, 0) AS family_claims
FROM icd_codes i LEFT JOIN parents ON parents.member = i.code LEFT JOIN counts ON counts.code = i.code
