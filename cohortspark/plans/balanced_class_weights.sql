-- Balanced weight of each class of the 365-day design label.
WITH bp AS (WITH p AS (
  SELECT patient_identifier, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(age_diagnosis AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS age, primary_cancer AS primary_histology,
         extracranial_disease_status AS extracranial_disease,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(days_to_death_from_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS d, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(total_fu_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS fu
  FROM individual
), v AS (
  SELECT patient_identifier, visit_id, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(time_from_gk_days AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS day, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS kps FROM timeseries
), k AS (
  SELECT patient_identifier,
         arg_max([kps], [CASE WHEN day <= 0 THEN 1 ELSE 0 END, CASE WHEN day <= 0 THEN day ELSE -day END,
                       CASE WHEN day <= 0 THEN visit_id ELSE -visit_id END])[1] AS kps_pre_gk
  FROM v WHERE day IS NOT NULL GROUP BY patient_identifier
)
SELECT p.patient_identifier, age, primary_histology, extracranial_disease,
       d AS days_to_death_from_gk, fu AS total_fu_time,
       CAST(CASE WHEN d BETWEEN 0 AND 180 THEN 1 WHEN fu >= 180 THEN 0 END AS INTEGER) AS label_os_180d,
       CAST(CASE WHEN d BETWEEN 0 AND 365 THEN 1 WHEN fu >= 365 THEN 0 END AS INTEGER) AS label_os_365d,
       CAST(CASE WHEN d IS NOT NULL THEN 1 WHEN fu IS NOT NULL THEN 0 END AS INTEGER) AS label_os_any,
       k.kps_pre_gk
FROM p LEFT JOIN k USING (patient_identifier))
SELECT label, n_rows, sum(n_rows) OVER () / (2.0 * n_rows) AS weight FROM (
  SELECT label_os_365d AS label, count(*) AS n_rows FROM bp WHERE label_os_365d IS NOT NULL GROUP BY 1)
