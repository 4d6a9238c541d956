-- Radionecrosis label class counts by plan row and by patient.
WITH rows_ AS (
  SELECT g.patient_identifier, rn.label_rn_180d, rn.label_rn_365d, rn.label_rn_any
  FROM gkdetails g
  LEFT JOIN (SELECT gk_id FROM timeseries WHERE gk_id IS NOT NULL) v ON g.gk_id = v.gk_id
  LEFT JOIN (WITH e AS (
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
) rn ON g.patient_identifier = rn.patient_identifier
  LEFT JOIN (SELECT patient_identifier FROM individual) bp ON g.patient_identifier = bp.patient_identifier
), per AS (
  SELECT patient_identifier, max(label_rn_180d) AS a, max(label_rn_365d) AS b, max(label_rn_any) AS c
  FROM rows_ WHERE patient_identifier IS NOT NULL GROUP BY patient_identifier
)
SELECT 'label_rn_180d' AS label, (SELECT count(*) FILTER (WHERE label_rn_180d = 1) FROM rows_) AS n_pos_rows,
       (SELECT count(*) FILTER (WHERE label_rn_180d = 0) FROM rows_) AS n_neg_rows,
       (SELECT count(*) FILTER (WHERE a = 1) FROM per) AS n_pos_patients, (SELECT count(*) FILTER (WHERE a = 0) FROM per) AS n_neg_patients
UNION ALL
SELECT 'label_rn_365d', (SELECT count(*) FILTER (WHERE label_rn_365d = 1) FROM rows_), (SELECT count(*) FILTER (WHERE label_rn_365d = 0) FROM rows_),
       (SELECT count(*) FILTER (WHERE b = 1) FROM per), (SELECT count(*) FILTER (WHERE b = 0) FROM per)
UNION ALL
SELECT 'label_rn_any', (SELECT count(*) FILTER (WHERE label_rn_any = 1) FROM rows_), (SELECT count(*) FILTER (WHERE label_rn_any = 0) FROM rows_),
       (SELECT count(*) FILTER (WHERE c = 1) FROM per), (SELECT count(*) FILTER (WHERE c = 0) FROM per)
