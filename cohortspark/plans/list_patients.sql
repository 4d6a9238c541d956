-- First 200 stored patient ids in ascending order.
WITH p AS (SELECT patient_identifier, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(age_diagnosis AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS age, primary_cancer AS primary_histology,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(extracranial_disease_status AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS extracranial_disease, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps_at_gks AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS kps_pre_gk,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(total_fu_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS total_fu_time, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(days_to_death_from_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS days_to_death_from_gk
  FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_identifier ORDER BY
      age_diagnosis ASC NULLS FIRST, sex ASC NULLS FIRST, primary_cancer ASC NULLS FIRST,
      extracranial_disease_status ASC NULLS FIRST, kps_at_gks ASC NULLS FIRST,
      days_to_death_from_gk ASC NULLS FIRST, total_fu_time ASC NULLS FIRST, comments ASC NULLS FIRST) AS rn
    FROM individual) WHERE rn = 1))
SELECT CAST(row_number() OVER (ORDER BY patient_identifier) AS INTEGER) AS rank, CAST(patient_identifier AS VARCHAR) AS patient_id
FROM (SELECT DISTINCT patient_identifier FROM p ORDER BY patient_identifier LIMIT 200)
