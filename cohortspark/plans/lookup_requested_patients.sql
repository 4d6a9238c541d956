-- Curve lookups by id resolved against stored patients (compared as text).
WITH r AS (
  SELECT request_id, arg_min(patient_ref, (received_at, sent_at)) AS patient_ref FROM (
    SELECT request_id, received_at, sent_at,
           url_decode(replace(regexp_extract(split_part(path, '?', 1), '^GET /os_curve/([^/]+)$', 1), '+', '%2B')) AS patient_ref
    FROM request_log WHERE regexp_full_match(split_part(path, '?', 1), 'GET /os_curve/[^/]+')
  ) GROUP BY request_id
), ids AS (SELECT DISTINCT patient_identifier FROM individual)
SELECT r.request_id, r.patient_ref, ids.patient_identifier IS NOT NULL AS found, ids.patient_identifier
FROM r LEFT JOIN ids ON r.patient_ref = CAST(ids.patient_identifier AS VARCHAR)
