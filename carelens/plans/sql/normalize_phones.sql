-- Home phone without ( ) - and spaces; main phone is the cell unless blank.
WITH p AS (
  SELECT row_seq, translate(home_phone, '()- ', '') AS home_phone, cell_phone
  FROM patient_roster
)
SELECT row_seq, home_phone, cell_phone,
  CASE WHEN cell_phone IS NULL OR rtrim(cell_phone, ' ') = '' THEN home_phone ELSE cell_phone END AS main_phone
FROM p
