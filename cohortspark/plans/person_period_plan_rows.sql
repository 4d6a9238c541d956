-- Patient x plan-row x horizon expansion with the dead-by label.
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
FROM p), w AS (SELECT g.patient_identifier AS patient_identifier,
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
  FROM timeseries WHERE gk_id IS NOT NULL) v ON g.gk_id = v.gk_id), j AS (
  SELECT p.patient_identifier, w.gk_id, w.target_working_label, p.days_to_death_from_gk AS d, p.total_fu_time AS fu
  FROM p LEFT JOIN w ON p.patient_identifier = w.patient_identifier
)
SELECT patient_identifier, gk_id, target_working_label, CAST(m AS INTEGER) AS horizon_m, CAST(m AS DOUBLE) AS interval_months,
       CAST(CASE WHEN d IS NOT NULL AND d <= m * 30.4375 THEN 1 WHEN fu IS NOT NULL AND fu >= m * 30.4375 THEN 0 END AS INTEGER) AS y
FROM j CROSS JOIN (SELECT unnest([3, 6, 9, 12, 15, 18, 21, 24]) AS m)
