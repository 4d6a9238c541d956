-- Standard ETL plan rows: plan columns, the session's visit measurements, patient labels.
WITH v AS (
  SELECT gk_id,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(num_gk_targets AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS num_gk_targets,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(total_num_tumors_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS total_num_tumors_gk,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(num_lobar_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS num_lobar_gk,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(num_brainstem_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS num_brainstem_gk,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(num_thal_bg_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS num_thal_bg_gk,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(num_cerebellum_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS num_cerebellum_gk,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(num_skull_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS num_skull_gk,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(xdimension_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS xdimension_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(ydimension_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS ydimension_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(zdimension_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS zdimension_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(max_linear_dimension_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS max_linear_dimension_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(target_volume_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS largest_target_volume_cc,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(planned_isodose_volume_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS piv_cc_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(volume_12gy_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS v12_cc_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(num_isocenters_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS num_isocenters_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(margin_dose_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS margin_dose_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(percent_isodose_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS percent_isodose_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(pci_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS pci_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(gri_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS gri_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(max_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS max_dose_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(min_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS min_dose_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(mean_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS mean_dose_largest
  FROM timeseries WHERE gk_id IS NOT NULL
), rn AS (WITH e AS (
  SELECT patient_identifier, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(time_from_gk_days AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS t, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(ctcae_cns_necrosis AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS g FROM timeseries
), flag AS (SELECT count(t) > 0 AS has_days FROM e),
per AS (
  SELECT patient_identifier,
         max(CASE WHEN g >= 2 THEN 1 ELSE 0 END) AS any_,
         max(CASE WHEN t BETWEEN 0 AND 180 THEN CASE WHEN g >= 2 THEN 1 ELSE 0 END END) AS h180,
         max(CASE WHEN t BETWEEN 0 AND 365 THEN CASE WHEN g >= 2 THEN 1 ELSE 0 END END) AS h365
  FROM e WHERE g IS NOT NULL GROUP BY patient_identifier
)
SELECT ids.patient_identifier,
       CAST(CASE WHEN (SELECT has_days FROM flag) THEN h180 ELSE any_ END AS INTEGER) AS label_rn_180d,
       CAST(CASE WHEN (SELECT has_days FROM flag) THEN h365 ELSE any_ END AS INTEGER) AS label_rn_365d,
       CAST(any_ AS INTEGER) AS label_rn_any
FROM (SELECT DISTINCT patient_identifier FROM timeseries) ids LEFT JOIN per USING (patient_identifier)
), bp AS (WITH p AS (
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
FROM p LEFT JOIN k USING (patient_identifier)
)
SELECT g.patient_identifier, g.gk_id, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.margin_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS margin_dose, TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.beam_on_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS beam_on_time_min,
       v.num_gk_targets, v.total_num_tumors_gk, v.num_lobar_gk, v.num_brainstem_gk, v.num_thal_bg_gk, v.num_cerebellum_gk, v.num_skull_gk, v.xdimension_largest, v.ydimension_largest, v.zdimension_largest, v.max_linear_dimension_largest, v.largest_target_volume_cc, v.piv_cc_largest, v.v12_cc_largest, v.num_isocenters_largest, v.margin_dose_largest, v.percent_isodose_largest, v.pci_largest, v.gri_largest, v.max_dose_largest, v.min_dose_largest, v.mean_dose_largest,
       rn.label_rn_180d, rn.label_rn_365d, rn.label_rn_any,
       bp.label_os_180d, bp.label_os_365d, bp.label_os_any, bp.kps_pre_gk
FROM gkdetails g
LEFT JOIN v ON g.gk_id = v.gk_id
LEFT JOIN rn ON g.patient_identifier = rn.patient_identifier
LEFT JOIN bp ON g.patient_identifier = bp.patient_identifier
