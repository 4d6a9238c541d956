-- Visit closest to day 0 per patient (smaller |day|, then earlier day, then smaller visit id).
WITH v AS (SELECT patient_identifier, visit_id, gk_id, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(time_from_gk_days AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS time_from_gk_days, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS kps FROM timeseries)
SELECT patient_identifier, visit_id, gk_id, time_from_gk_days, kps FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_identifier ORDER BY abs(time_from_gk_days), time_from_gk_days, visit_id) AS rn
  FROM v WHERE time_from_gk_days IS NOT NULL) WHERE rn = 1
