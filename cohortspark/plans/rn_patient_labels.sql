-- Per-patient radionecrosis labels (grade >= 2) within 180 / 365 days and ever.
WITH e AS (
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
