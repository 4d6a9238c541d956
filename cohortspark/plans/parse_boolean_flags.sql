-- Raw extracranial-disease forms and how the flag parser reads them.
SELECT extracranial_disease_status AS raw_value,
       CASE WHEN lower(extracranial_disease_status) IN ('true', '1', 'yes') THEN true
            WHEN lower(extracranial_disease_status) IN ('false', '0', 'no') THEN false END AS flag,
       count(*) AS n_rows
FROM individual GROUP BY extracranial_disease_status
