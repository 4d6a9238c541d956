-- Strict and lenient parse rates of each numeric text column.
SELECT 'individual' AS table_name, 'age_diagnosis' AS column_name, count(age_diagnosis) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(age_diagnosis), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(age_diagnosis AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(age_diagnosis) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(age_diagnosis AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM individual
UNION ALL
SELECT 'individual' AS table_name, 'extracranial_disease_status' AS column_name, count(extracranial_disease_status) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(extracranial_disease_status), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(extracranial_disease_status AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(extracranial_disease_status) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(extracranial_disease_status AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM individual
UNION ALL
SELECT 'individual' AS table_name, 'kps_at_gks' AS column_name, count(kps_at_gks) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(kps_at_gks), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps_at_gks AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(kps_at_gks) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps_at_gks AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM individual
UNION ALL
SELECT 'individual' AS table_name, 'days_to_death_from_gk' AS column_name, count(days_to_death_from_gk) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(days_to_death_from_gk), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(days_to_death_from_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(days_to_death_from_gk) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(days_to_death_from_gk AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM individual
UNION ALL
SELECT 'individual' AS table_name, 'total_fu_time' AS column_name, count(total_fu_time) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(total_fu_time), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(total_fu_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(total_fu_time) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(total_fu_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM individual
UNION ALL
SELECT 'timeseries' AS table_name, 'time_from_gk_days' AS column_name, count(time_from_gk_days) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(time_from_gk_days), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(time_from_gk_days AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(time_from_gk_days) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(time_from_gk_days AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM timeseries
UNION ALL
SELECT 'timeseries' AS table_name, 'ctcae_cns_necrosis' AS column_name, count(ctcae_cns_necrosis) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(ctcae_cns_necrosis), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(ctcae_cns_necrosis AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(ctcae_cns_necrosis) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(ctcae_cns_necrosis AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM timeseries
UNION ALL
SELECT 'timeseries' AS table_name, 'kps' AS column_name, count(kps) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(kps), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(kps) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM timeseries
UNION ALL
SELECT 'timeseries' AS table_name, 'kps_at_gks' AS column_name, count(kps_at_gks) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(kps_at_gks), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps_at_gks AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(kps_at_gks) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(kps_at_gks AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM timeseries
UNION ALL
SELECT 'timeseries' AS table_name, 'margin_dose_largest' AS column_name, count(margin_dose_largest) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(margin_dose_largest), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(margin_dose_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(margin_dose_largest) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(margin_dose_largest AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM timeseries
UNION ALL
SELECT 'timeseries' AS table_name, 'beam_on_time' AS column_name, count(beam_on_time) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(beam_on_time), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(beam_on_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(beam_on_time) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(beam_on_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM timeseries
UNION ALL
SELECT 'gkdetails' AS table_name, 'margin_dose' AS column_name, count(margin_dose) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(margin_dose), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(margin_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(margin_dose) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(margin_dose AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM gkdetails
UNION ALL
SELECT 'gkdetails' AS table_name, 'beam_on_time' AS column_name, count(beam_on_time) AS n_non_null, count(*) FILTER (WHERE regexp_full_match(trim(beam_on_time), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_strict, count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(beam_on_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_lenient, count(beam_on_time) - count(TRY_CAST(NULLIF(regexp_extract(regexp_replace(CAST(beam_on_time AS VARCHAR), '[^0-9eE+.-]', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$', 0), '') AS DOUBLE)) AS n_failed FROM gkdetails
