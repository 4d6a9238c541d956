-- Referential checks between the patient, visit and plan sheets.
SELECT 'plan_null_gk_id' AS "check", count(*) AS n_rows FROM gkdetails WHERE gk_id IS NULL
UNION ALL
SELECT 'plan_session_without_visit', count(*) FROM gkdetails g
 WHERE gk_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM timeseries t WHERE t.gk_id = g.gk_id)
UNION ALL
SELECT 'plan_patient_unknown', count(*) FROM gkdetails g
 WHERE NOT EXISTS (SELECT 1 FROM individual i WHERE i.patient_identifier = g.patient_identifier)
UNION ALL
SELECT 'visit_patient_unknown', count(*) FROM timeseries t
 WHERE NOT EXISTS (SELECT 1 FROM individual i WHERE i.patient_identifier = t.patient_identifier)
UNION ALL
SELECT 'plan_patient_mismatch', count(*) FROM gkdetails g
 WHERE EXISTS (SELECT 1 FROM timeseries t WHERE t.gk_id = g.gk_id)
   AND NOT EXISTS (SELECT 1 FROM timeseries t WHERE t.gk_id = g.gk_id AND t.patient_identifier = g.patient_identifier)
