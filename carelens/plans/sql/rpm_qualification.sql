-- RPM codes, flag, reason, lowest device data point and device per row.
WITH c AS (
  SELECT row_seq,
    CASE WHEN j IS NULL THEN NULL ELSE array_to_string(list_sort(list_distinct(string_split(replace(regexp_replace(j, ',+', ',', 'g'), ' ', ''), ','))), ', ') END AS cd
  FROM (SELECT row_seq, dx1 || ',' || dx2 || ',' || dx3 || ',' || dx4 || ',' || dx_last_visit AS j FROM patient_roster)
), t AS (
  SELECT DISTINCT row_seq, unnest(string_split(cd, ', ')) AS code FROM c WHERE cd IS NOT NULL
), rt AS (
  SELECT * FROM t WHERE code IN (SELECT code FROM program_codes WHERE list_name = 'RPM')
), m AS (
  SELECT row_seq, string_agg(code, ', ' ORDER BY code) AS f FROM rt GROUP BY row_seq
), d AS (
  SELECT row_seq, data_point FROM (
    SELECT rt.row_seq, p.code, p.data_point,
      row_number() OVER (PARTITION BY rt.row_seq ORDER BY p.code ASC NULLS FIRST, p.data_point ASC NULLS FIRST) AS rn
    FROM rt JOIN program_codes p ON p.list_name = 'DEVICE' AND p.code = rt.code) WHERE rn = 1
)
SELECT c.row_seq, m.f AS rpm_filtered_diagnoses,
  CASE WHEN m.f IS NOT NULL THEN 'RPM' END AS rpm_qualified,
  CASE WHEN m.f IS NOT NULL THEN 'Monitoring Physiological Data' END AS rpm_monitoring_reason,
  d.data_point AS rpm_data_point,
  CASE d.data_point WHEN 'Blood Pressure' THEN 'Blood Pressure Monitor' WHEN 'Blood Glucose' THEN 'Glucose Meter'
    WHEN 'Oxygen Satuation' THEN 'Pulse Oximeter' WHEN 'Oxygen Saturation' THEN 'Pulse Oximeter' END AS rpm_device
FROM c LEFT JOIN m ON c.row_seq = m.row_seq LEFT JOIN d ON c.row_seq = d.row_seq
