-- Censored, uncensored and monthly label rules compared at 180 and 365 days.
WITH p AS (WITH p AS (
  SELECT patient_identifier, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(age_diagnosis AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS age, primary_cancer AS primary_histology,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(extracranial_disease_status AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS extracranial_disease, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps_at_gks AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS kps_pre_gk,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(total_fu_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS total_fu_time, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(days_to_death_from_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS days_to_death_from_gk
  FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_identifier ORDER BY
      age_diagnosis ASC NULLS FIRST, sex ASC NULLS FIRST, primary_cancer ASC NULLS FIRST,
      extracranial_disease_status ASC NULLS FIRST, kps_at_gks ASC NULLS FIRST,
      days_to_death_from_gk ASC NULLS FIRST, total_fu_time ASC NULLS FIRST, comments ASC NULLS FIRST) AS rn
    FROM individual) WHERE rn = 1)
)
SELECT *, CAST(coalesce(days_to_death_from_gk <= 180, false) AS INTEGER) AS label_os_180d,
          CAST(coalesce(days_to_death_from_gk <= 365, false) AS INTEGER) AS label_os_365d,
          CAST(coalesce(days_to_death_from_gk > 0, false) AS INTEGER) AS label_os_any
FROM p), h AS (SELECT * FROM (VALUES (180, 6), (365, 12)) t(hd, m))
SELECT CAST(hd AS INTEGER) AS horizon_days, count(*) AS n_patients,
       count(*) FILTER (WHERE c IS NULL) AS n_c_null,
       count(*) FILTER (WHERE c IS NOT NULL AND c <> u) AS n_c_u_differ,
       count(*) FILTER (WHERE v IS NOT NULL AND u <> v) AS n_u_v_differ
FROM (
  SELECT hd,
         CASE WHEN days_to_death_from_gk BETWEEN 0 AND hd THEN 1 WHEN total_fu_time >= hd THEN 0 END AS c,
         CASE WHEN hd = 180 THEN label_os_180d ELSE label_os_365d END AS u,
         CASE WHEN days_to_death_from_gk IS NOT NULL AND days_to_death_from_gk <= m * 30.4375 THEN 1
              WHEN total_fu_time IS NOT NULL AND total_fu_time >= m * 30.4375 THEN 0 END AS v
  FROM p CROSS JOIN h
) GROUP BY hd
