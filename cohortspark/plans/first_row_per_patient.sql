-- One raw patient row per patient: the row sorting first by its columns (nulls first).
SELECT patient_identifier, age_diagnosis, sex, primary_cancer, extracranial_disease_status, kps_at_gks,
       days_to_death_from_gk, total_fu_time, comments
FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_identifier ORDER BY
      age_diagnosis ASC NULLS FIRST, sex ASC NULLS FIRST, primary_cancer ASC NULLS FIRST,
      extracranial_disease_status ASC NULLS FIRST, kps_at_gks ASC NULLS FIRST,
      days_to_death_from_gk ASC NULLS FIRST, total_fu_time ASC NULLS FIRST, comments ASC NULLS FIRST) AS rn
    FROM individual) WHERE rn = 1)
