-- Known, dead and censored-or-unknown patients at each horizon.
WITH p AS (SELECT patient_identifier, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(age_diagnosis AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS age, primary_cancer AS primary_histology,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(extracranial_disease_status AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS extracranial_disease, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps_at_gks AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS kps_pre_gk,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(total_fu_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS total_fu_time, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(days_to_death_from_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS days_to_death_from_gk
  FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_identifier ORDER BY
      age_diagnosis ASC NULLS FIRST, sex ASC NULLS FIRST, primary_cancer ASC NULLS FIRST,
      extracranial_disease_status ASC NULLS FIRST, kps_at_gks ASC NULLS FIRST,
      days_to_death_from_gk ASC NULLS FIRST, total_fu_time ASC NULLS FIRST, comments ASC NULLS FIRST) AS rn
    FROM individual) WHERE rn = 1)), pp AS (SELECT patient_identifier, primary_histology, d, fu, m, CAST(CASE WHEN d IS NOT NULL AND d <= m * 30.4375 THEN 1 WHEN fu IS NOT NULL AND fu >= m * 30.4375 THEN 0 END AS INTEGER) AS y
  FROM (SELECT patient_identifier, primary_histology, days_to_death_from_gk AS d, total_fu_time AS fu FROM p) CROSS JOIN (SELECT unnest([3, 6, 9, 12, 15, 18, 21, 24]) AS m))
SELECT CAST(m AS INTEGER) AS horizon_m, count(y) AS n_known, count(*) FILTER (WHERE y = 1) AS n_dead,
       count(*) FILTER (WHERE y IS NULL) AS n_censored_or_unknown
FROM pp GROUP BY m
