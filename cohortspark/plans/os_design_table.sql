-- Fixed-horizon design table: patients with a known 365-day label plus the plan roll-up.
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
FROM p LEFT JOIN k USING (patient_identifier)), r AS (WITH w AS (
SELECT g.patient_identifier AS patient_identifier,
       g.gk_id AS gk_id,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.days_after_initial_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS days_after_initial_gk,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.gk_count AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS gk_count,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.target_count AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS num_targets,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.total_targets AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS total_targets,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.largest_target_in_plan AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS largest_target_in_plan,
       g.target_working_label AS target_working_label,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.target_volume AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS target_volume,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.planned_isodose_volume AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS piv_cc,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.pci AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS pci,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.gri AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS gri,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.margin_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS margin_dose,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.percent_isodose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS percent_isodose,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.volume_12gy AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS v12_cc,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.max_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS max_dose_plan,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.beam_on_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS beam_on_time_min,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(g.total_vol_all_targets AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS total_vol_all_targets,
       v.total_vol_all_targets_ts, v.num_gk_targets, v.total_num_tumors_gk, v.num_lobar_gk, v.num_brainstem_gk, v.num_thal_bg_gk, v.num_cerebellum_gk, v.num_skull_gk, v.xdimension_largest, v.ydimension_largest, v.zdimension_largest, v.max_linear_dimension_largest, v.target_volume_largest, v.piv_cc_largest, v.coverage_largest, v.pci_largest, v.gri_largest, v.margin_dose_largest, v.percent_isodose_largest, v.v12_cc_largest, v.num_isocenters_largest, v.max_dose_largest, v.min_dose_largest, v.mean_dose_largest, v.beam_on_time, v.kps_at_gks
FROM gkdetails g LEFT JOIN (
  SELECT gk_id,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(total_vol_all_targets AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS total_vol_all_targets_ts,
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
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(target_volume_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS target_volume_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(planned_isodose_volume_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS piv_cc_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(coverage_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS coverage_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(pci_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS pci_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(gri_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS gri_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(margin_dose_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS margin_dose_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(percent_isodose_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS percent_isodose_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(volume_12gy_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS v12_cc_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(num_isocenters_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS num_isocenters_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(max_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS max_dose_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(min_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS min_dose_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(mean_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS mean_dose_largest,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(beam_on_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS beam_on_time,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps_at_gks AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE) AS kps_at_gks
  FROM timeseries WHERE gk_id IS NOT NULL) v ON g.gk_id = v.gk_id
)
SELECT patient_identifier,
       coalesce(sum(num_targets), 0) AS num_targets_sum, max(num_targets) AS num_targets_max,
       coalesce(sum(num_gk_targets), 0) AS num_gk_targets_sum, max(num_gk_targets) AS num_gk_targets_max,
       coalesce(sum(total_num_tumors_gk), 0) AS total_num_tumors_gk_sum, max(total_num_tumors_gk) AS total_num_tumors_gk_max,
       coalesce(sum(num_lobar_gk), 0) AS num_lobar_gk_sum, max(num_lobar_gk) AS num_lobar_gk_max,
       coalesce(sum(num_brainstem_gk), 0) AS num_brainstem_gk_sum, max(num_brainstem_gk) AS num_brainstem_gk_max,
       coalesce(sum(num_thal_bg_gk), 0) AS num_thal_bg_gk_sum, max(num_thal_bg_gk) AS num_thal_bg_gk_max,
       coalesce(sum(num_cerebellum_gk), 0) AS num_cerebellum_gk_sum, max(num_cerebellum_gk) AS num_cerebellum_gk_max,
       coalesce(sum(num_skull_gk), 0) AS num_skull_gk_sum, max(num_skull_gk) AS num_skull_gk_max,
       coalesce(sum(total_vol_all_targets), 0) AS total_vol_all_targets_sum, max(total_vol_all_targets) AS total_vol_all_targets_max,
       avg(margin_dose) AS margin_dose_mean, max(margin_dose) AS margin_dose_max,
       avg(beam_on_time_min) AS beam_on_time_min_mean, max(beam_on_time_min) AS beam_on_time_min_max,
       avg(piv_cc) AS piv_cc_mean, max(piv_cc) AS piv_cc_max,
       avg(v12_cc) AS v12_cc_mean, max(v12_cc) AS v12_cc_max,
       avg(max_linear_dimension_largest) AS max_linear_dimension_largest_mean, max(max_linear_dimension_largest) AS max_linear_dimension_largest_max,
       avg(xdimension_largest) AS xdimension_largest_mean, max(xdimension_largest) AS xdimension_largest_max,
       avg(ydimension_largest) AS ydimension_largest_mean, max(ydimension_largest) AS ydimension_largest_max,
       avg(zdimension_largest) AS zdimension_largest_mean, max(zdimension_largest) AS zdimension_largest_max,
       avg(piv_cc_largest) AS piv_cc_largest_mean, max(piv_cc_largest) AS piv_cc_largest_max,
       avg(v12_cc_largest) AS v12_cc_largest_mean, max(v12_cc_largest) AS v12_cc_largest_max,
       avg(margin_dose_largest) AS margin_dose_largest_mean, max(margin_dose_largest) AS margin_dose_largest_max,
       avg(percent_isodose_largest) AS percent_isodose_largest_mean, max(percent_isodose_largest) AS percent_isodose_largest_max,
       avg(pci_largest) AS pci_largest_mean, max(pci_largest) AS pci_largest_max,
       avg(gri_largest) AS gri_largest_mean, max(gri_largest) AS gri_largest_max,
       avg(max_dose_largest) AS max_dose_largest_mean, max(max_dose_largest) AS max_dose_largest_max,
       avg(min_dose_largest) AS min_dose_largest_mean, max(min_dose_largest) AS min_dose_largest_max,
       avg(mean_dose_largest) AS mean_dose_largest_mean, max(mean_dose_largest) AS mean_dose_largest_max
FROM w WHERE patient_identifier IS NOT NULL GROUP BY patient_identifier)
SELECT bp.patient_identifier, bp.label_os_365d AS label, bp.age, bp.primary_histology, bp.extracranial_disease, bp.kps_pre_gk,
       r.num_targets_sum, r.num_targets_max, r.num_gk_targets_sum, r.num_gk_targets_max, r.total_num_tumors_gk_sum, r.total_num_tumors_gk_max, r.num_lobar_gk_sum, r.num_lobar_gk_max, r.num_brainstem_gk_sum, r.num_brainstem_gk_max, r.num_thal_bg_gk_sum, r.num_thal_bg_gk_max, r.num_cerebellum_gk_sum, r.num_cerebellum_gk_max, r.num_skull_gk_sum, r.num_skull_gk_max, r.total_vol_all_targets_sum, r.total_vol_all_targets_max, r.margin_dose_mean, r.margin_dose_max, r.beam_on_time_min_mean, r.beam_on_time_min_max, r.piv_cc_mean, r.piv_cc_max, r.v12_cc_mean, r.v12_cc_max, r.max_linear_dimension_largest_mean, r.max_linear_dimension_largest_max, r.xdimension_largest_mean, r.xdimension_largest_max, r.ydimension_largest_mean, r.ydimension_largest_max, r.zdimension_largest_mean, r.zdimension_largest_max, r.piv_cc_largest_mean, r.piv_cc_largest_max, r.v12_cc_largest_mean, r.v12_cc_largest_max, r.margin_dose_largest_mean, r.margin_dose_largest_max, r.percent_isodose_largest_mean, r.percent_isodose_largest_max, r.pci_largest_mean, r.pci_largest_max, r.gri_largest_mean, r.gri_largest_max, r.max_dose_largest_mean, r.max_dose_largest_max, r.min_dose_largest_mean, r.min_dose_largest_max, r.mean_dose_largest_mean, r.mean_dose_largest_max
FROM bp LEFT JOIN r ON bp.patient_identifier = r.patient_identifier
WHERE bp.label_os_365d IS NOT NULL
