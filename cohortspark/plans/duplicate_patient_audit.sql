-- Patients repeated in the patient sheet, with distinct rows and conflicting columns.
SELECT patient_identifier, count(*) AS n_rows,
       count(DISTINCT (age_diagnosis, sex, primary_cancer, extracranial_disease_status, kps_at_gks,
                       days_to_death_from_gk, total_fu_time, comments)) AS n_distinct_rows,
       count(DISTINCT (age_diagnosis, sex, primary_cancer, extracranial_disease_status, kps_at_gks,
                       days_to_death_from_gk, total_fu_time, comments)) > 1 AS conflicting,
       list_filter([
         CASE WHEN count(DISTINCT age_diagnosis) + max(CASE WHEN age_diagnosis IS NULL THEN 1 ELSE 0 END) > 1 THEN 'age_diagnosis' END,
         CASE WHEN count(DISTINCT sex) + max(CASE WHEN sex IS NULL THEN 1 ELSE 0 END) > 1 THEN 'sex' END,
         CASE WHEN count(DISTINCT primary_cancer) + max(CASE WHEN primary_cancer IS NULL THEN 1 ELSE 0 END) > 1 THEN 'primary_cancer' END,
         CASE WHEN count(DISTINCT extracranial_disease_status) + max(CASE WHEN extracranial_disease_status IS NULL THEN 1 ELSE 0 END) > 1 THEN 'extracranial_disease_status' END,
         CASE WHEN count(DISTINCT kps_at_gks) + max(CASE WHEN kps_at_gks IS NULL THEN 1 ELSE 0 END) > 1 THEN 'kps_at_gks' END,
         CASE WHEN count(DISTINCT days_to_death_from_gk) + max(CASE WHEN days_to_death_from_gk IS NULL THEN 1 ELSE 0 END) > 1 THEN 'days_to_death_from_gk' END,
         CASE WHEN count(DISTINCT total_fu_time) + max(CASE WHEN total_fu_time IS NULL THEN 1 ELSE 0 END) > 1 THEN 'total_fu_time' END,
         CASE WHEN count(DISTINCT comments) + max(CASE WHEN comments IS NULL THEN 1 ELSE 0 END) > 1 THEN 'comments' END
       ], lambda x: x IS NOT NULL) AS conflicting_columns
FROM individual GROUP BY patient_identifier HAVING count(*) > 1
