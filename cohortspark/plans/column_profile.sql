-- Quality profile of every wide plan column.
WITH w AS (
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
SELECT 'patient_identifier' AS column_name, count(*) AS n_rows, count(patient_identifier) AS n_non_null, CASE WHEN count(*) > 0 THEN count(patient_identifier) / count(*) END AS non_null_frac, count(DISTINCT patient_identifier) AS n_distinct, count(DISTINCT patient_identifier) = 1 AS is_constant FROM w
UNION ALL
SELECT 'gk_id' AS column_name, count(*) AS n_rows, count(gk_id) AS n_non_null, CASE WHEN count(*) > 0 THEN count(gk_id) / count(*) END AS non_null_frac, count(DISTINCT gk_id) AS n_distinct, count(DISTINCT gk_id) = 1 AS is_constant FROM w
UNION ALL
SELECT 'days_after_initial_gk' AS column_name, count(*) AS n_rows, count(days_after_initial_gk) AS n_non_null, CASE WHEN count(*) > 0 THEN count(days_after_initial_gk) / count(*) END AS non_null_frac, count(DISTINCT days_after_initial_gk) AS n_distinct, count(DISTINCT days_after_initial_gk) = 1 AS is_constant FROM w
UNION ALL
SELECT 'gk_count' AS column_name, count(*) AS n_rows, count(gk_count) AS n_non_null, CASE WHEN count(*) > 0 THEN count(gk_count) / count(*) END AS non_null_frac, count(DISTINCT gk_count) AS n_distinct, count(DISTINCT gk_count) = 1 AS is_constant FROM w
UNION ALL
SELECT 'num_targets' AS column_name, count(*) AS n_rows, count(num_targets) AS n_non_null, CASE WHEN count(*) > 0 THEN count(num_targets) / count(*) END AS non_null_frac, count(DISTINCT num_targets) AS n_distinct, count(DISTINCT num_targets) = 1 AS is_constant FROM w
UNION ALL
SELECT 'total_targets' AS column_name, count(*) AS n_rows, count(total_targets) AS n_non_null, CASE WHEN count(*) > 0 THEN count(total_targets) / count(*) END AS non_null_frac, count(DISTINCT total_targets) AS n_distinct, count(DISTINCT total_targets) = 1 AS is_constant FROM w
UNION ALL
SELECT 'largest_target_in_plan' AS column_name, count(*) AS n_rows, count(largest_target_in_plan) AS n_non_null, CASE WHEN count(*) > 0 THEN count(largest_target_in_plan) / count(*) END AS non_null_frac, count(DISTINCT largest_target_in_plan) AS n_distinct, count(DISTINCT largest_target_in_plan) = 1 AS is_constant FROM w
UNION ALL
SELECT 'target_working_label' AS column_name, count(*) AS n_rows, count(target_working_label) AS n_non_null, CASE WHEN count(*) > 0 THEN count(target_working_label) / count(*) END AS non_null_frac, count(DISTINCT target_working_label) AS n_distinct, count(DISTINCT target_working_label) = 1 AS is_constant FROM w
UNION ALL
SELECT 'target_volume' AS column_name, count(*) AS n_rows, count(target_volume) AS n_non_null, CASE WHEN count(*) > 0 THEN count(target_volume) / count(*) END AS non_null_frac, count(DISTINCT target_volume) AS n_distinct, count(DISTINCT target_volume) = 1 AS is_constant FROM w
UNION ALL
SELECT 'piv_cc' AS column_name, count(*) AS n_rows, count(piv_cc) AS n_non_null, CASE WHEN count(*) > 0 THEN count(piv_cc) / count(*) END AS non_null_frac, count(DISTINCT piv_cc) AS n_distinct, count(DISTINCT piv_cc) = 1 AS is_constant FROM w
UNION ALL
SELECT 'pci' AS column_name, count(*) AS n_rows, count(pci) AS n_non_null, CASE WHEN count(*) > 0 THEN count(pci) / count(*) END AS non_null_frac, count(DISTINCT pci) AS n_distinct, count(DISTINCT pci) = 1 AS is_constant FROM w
UNION ALL
SELECT 'gri' AS column_name, count(*) AS n_rows, count(gri) AS n_non_null, CASE WHEN count(*) > 0 THEN count(gri) / count(*) END AS non_null_frac, count(DISTINCT gri) AS n_distinct, count(DISTINCT gri) = 1 AS is_constant FROM w
UNION ALL
SELECT 'margin_dose' AS column_name, count(*) AS n_rows, count(margin_dose) AS n_non_null, CASE WHEN count(*) > 0 THEN count(margin_dose) / count(*) END AS non_null_frac, count(DISTINCT margin_dose) AS n_distinct, count(DISTINCT margin_dose) = 1 AS is_constant FROM w
UNION ALL
SELECT 'percent_isodose' AS column_name, count(*) AS n_rows, count(percent_isodose) AS n_non_null, CASE WHEN count(*) > 0 THEN count(percent_isodose) / count(*) END AS non_null_frac, count(DISTINCT percent_isodose) AS n_distinct, count(DISTINCT percent_isodose) = 1 AS is_constant FROM w
UNION ALL
SELECT 'v12_cc' AS column_name, count(*) AS n_rows, count(v12_cc) AS n_non_null, CASE WHEN count(*) > 0 THEN count(v12_cc) / count(*) END AS non_null_frac, count(DISTINCT v12_cc) AS n_distinct, count(DISTINCT v12_cc) = 1 AS is_constant FROM w
UNION ALL
SELECT 'max_dose_plan' AS column_name, count(*) AS n_rows, count(max_dose_plan) AS n_non_null, CASE WHEN count(*) > 0 THEN count(max_dose_plan) / count(*) END AS non_null_frac, count(DISTINCT max_dose_plan) AS n_distinct, count(DISTINCT max_dose_plan) = 1 AS is_constant FROM w
UNION ALL
SELECT 'beam_on_time_min' AS column_name, count(*) AS n_rows, count(beam_on_time_min) AS n_non_null, CASE WHEN count(*) > 0 THEN count(beam_on_time_min) / count(*) END AS non_null_frac, count(DISTINCT beam_on_time_min) AS n_distinct, count(DISTINCT beam_on_time_min) = 1 AS is_constant FROM w
UNION ALL
SELECT 'total_vol_all_targets' AS column_name, count(*) AS n_rows, count(total_vol_all_targets) AS n_non_null, CASE WHEN count(*) > 0 THEN count(total_vol_all_targets) / count(*) END AS non_null_frac, count(DISTINCT total_vol_all_targets) AS n_distinct, count(DISTINCT total_vol_all_targets) = 1 AS is_constant FROM w
UNION ALL
SELECT 'total_vol_all_targets_ts' AS column_name, count(*) AS n_rows, count(total_vol_all_targets_ts) AS n_non_null, CASE WHEN count(*) > 0 THEN count(total_vol_all_targets_ts) / count(*) END AS non_null_frac, count(DISTINCT total_vol_all_targets_ts) AS n_distinct, count(DISTINCT total_vol_all_targets_ts) = 1 AS is_constant FROM w
UNION ALL
SELECT 'num_gk_targets' AS column_name, count(*) AS n_rows, count(num_gk_targets) AS n_non_null, CASE WHEN count(*) > 0 THEN count(num_gk_targets) / count(*) END AS non_null_frac, count(DISTINCT num_gk_targets) AS n_distinct, count(DISTINCT num_gk_targets) = 1 AS is_constant FROM w
UNION ALL
SELECT 'total_num_tumors_gk' AS column_name, count(*) AS n_rows, count(total_num_tumors_gk) AS n_non_null, CASE WHEN count(*) > 0 THEN count(total_num_tumors_gk) / count(*) END AS non_null_frac, count(DISTINCT total_num_tumors_gk) AS n_distinct, count(DISTINCT total_num_tumors_gk) = 1 AS is_constant FROM w
UNION ALL
SELECT 'num_lobar_gk' AS column_name, count(*) AS n_rows, count(num_lobar_gk) AS n_non_null, CASE WHEN count(*) > 0 THEN count(num_lobar_gk) / count(*) END AS non_null_frac, count(DISTINCT num_lobar_gk) AS n_distinct, count(DISTINCT num_lobar_gk) = 1 AS is_constant FROM w
UNION ALL
SELECT 'num_brainstem_gk' AS column_name, count(*) AS n_rows, count(num_brainstem_gk) AS n_non_null, CASE WHEN count(*) > 0 THEN count(num_brainstem_gk) / count(*) END AS non_null_frac, count(DISTINCT num_brainstem_gk) AS n_distinct, count(DISTINCT num_brainstem_gk) = 1 AS is_constant FROM w
UNION ALL
SELECT 'num_thal_bg_gk' AS column_name, count(*) AS n_rows, count(num_thal_bg_gk) AS n_non_null, CASE WHEN count(*) > 0 THEN count(num_thal_bg_gk) / count(*) END AS non_null_frac, count(DISTINCT num_thal_bg_gk) AS n_distinct, count(DISTINCT num_thal_bg_gk) = 1 AS is_constant FROM w
UNION ALL
SELECT 'num_cerebellum_gk' AS column_name, count(*) AS n_rows, count(num_cerebellum_gk) AS n_non_null, CASE WHEN count(*) > 0 THEN count(num_cerebellum_gk) / count(*) END AS non_null_frac, count(DISTINCT num_cerebellum_gk) AS n_distinct, count(DISTINCT num_cerebellum_gk) = 1 AS is_constant FROM w
UNION ALL
SELECT 'num_skull_gk' AS column_name, count(*) AS n_rows, count(num_skull_gk) AS n_non_null, CASE WHEN count(*) > 0 THEN count(num_skull_gk) / count(*) END AS non_null_frac, count(DISTINCT num_skull_gk) AS n_distinct, count(DISTINCT num_skull_gk) = 1 AS is_constant FROM w
UNION ALL
SELECT 'xdimension_largest' AS column_name, count(*) AS n_rows, count(xdimension_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(xdimension_largest) / count(*) END AS non_null_frac, count(DISTINCT xdimension_largest) AS n_distinct, count(DISTINCT xdimension_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'ydimension_largest' AS column_name, count(*) AS n_rows, count(ydimension_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(ydimension_largest) / count(*) END AS non_null_frac, count(DISTINCT ydimension_largest) AS n_distinct, count(DISTINCT ydimension_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'zdimension_largest' AS column_name, count(*) AS n_rows, count(zdimension_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(zdimension_largest) / count(*) END AS non_null_frac, count(DISTINCT zdimension_largest) AS n_distinct, count(DISTINCT zdimension_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'max_linear_dimension_largest' AS column_name, count(*) AS n_rows, count(max_linear_dimension_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(max_linear_dimension_largest) / count(*) END AS non_null_frac, count(DISTINCT max_linear_dimension_largest) AS n_distinct, count(DISTINCT max_linear_dimension_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'target_volume_largest' AS column_name, count(*) AS n_rows, count(target_volume_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(target_volume_largest) / count(*) END AS non_null_frac, count(DISTINCT target_volume_largest) AS n_distinct, count(DISTINCT target_volume_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'piv_cc_largest' AS column_name, count(*) AS n_rows, count(piv_cc_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(piv_cc_largest) / count(*) END AS non_null_frac, count(DISTINCT piv_cc_largest) AS n_distinct, count(DISTINCT piv_cc_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'coverage_largest' AS column_name, count(*) AS n_rows, count(coverage_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(coverage_largest) / count(*) END AS non_null_frac, count(DISTINCT coverage_largest) AS n_distinct, count(DISTINCT coverage_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'pci_largest' AS column_name, count(*) AS n_rows, count(pci_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(pci_largest) / count(*) END AS non_null_frac, count(DISTINCT pci_largest) AS n_distinct, count(DISTINCT pci_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'gri_largest' AS column_name, count(*) AS n_rows, count(gri_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(gri_largest) / count(*) END AS non_null_frac, count(DISTINCT gri_largest) AS n_distinct, count(DISTINCT gri_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'margin_dose_largest' AS column_name, count(*) AS n_rows, count(margin_dose_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(margin_dose_largest) / count(*) END AS non_null_frac, count(DISTINCT margin_dose_largest) AS n_distinct, count(DISTINCT margin_dose_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'percent_isodose_largest' AS column_name, count(*) AS n_rows, count(percent_isodose_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(percent_isodose_largest) / count(*) END AS non_null_frac, count(DISTINCT percent_isodose_largest) AS n_distinct, count(DISTINCT percent_isodose_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'v12_cc_largest' AS column_name, count(*) AS n_rows, count(v12_cc_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(v12_cc_largest) / count(*) END AS non_null_frac, count(DISTINCT v12_cc_largest) AS n_distinct, count(DISTINCT v12_cc_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'num_isocenters_largest' AS column_name, count(*) AS n_rows, count(num_isocenters_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(num_isocenters_largest) / count(*) END AS non_null_frac, count(DISTINCT num_isocenters_largest) AS n_distinct, count(DISTINCT num_isocenters_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'max_dose_largest' AS column_name, count(*) AS n_rows, count(max_dose_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(max_dose_largest) / count(*) END AS non_null_frac, count(DISTINCT max_dose_largest) AS n_distinct, count(DISTINCT max_dose_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'min_dose_largest' AS column_name, count(*) AS n_rows, count(min_dose_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(min_dose_largest) / count(*) END AS non_null_frac, count(DISTINCT min_dose_largest) AS n_distinct, count(DISTINCT min_dose_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'mean_dose_largest' AS column_name, count(*) AS n_rows, count(mean_dose_largest) AS n_non_null, CASE WHEN count(*) > 0 THEN count(mean_dose_largest) / count(*) END AS non_null_frac, count(DISTINCT mean_dose_largest) AS n_distinct, count(DISTINCT mean_dose_largest) = 1 AS is_constant FROM w
UNION ALL
SELECT 'beam_on_time' AS column_name, count(*) AS n_rows, count(beam_on_time) AS n_non_null, CASE WHEN count(*) > 0 THEN count(beam_on_time) / count(*) END AS non_null_frac, count(DISTINCT beam_on_time) AS n_distinct, count(DISTINCT beam_on_time) = 1 AS is_constant FROM w
UNION ALL
SELECT 'kps_at_gks' AS column_name, count(*) AS n_rows, count(kps_at_gks) AS n_non_null, CASE WHEN count(*) > 0 THEN count(kps_at_gks) / count(*) END AS non_null_frac, count(DISTINCT kps_at_gks) AS n_distinct, count(DISTINCT kps_at_gks) = 1 AS is_constant FROM w
