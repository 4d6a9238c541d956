-- Session ids repeated in the visit sheet and their plan-to-visit join fan-out.
WITH v AS (SELECT gk_id, count(*) AS n_visit_rows, count(DISTINCT visit_id) AS n_distinct_visit_ids
           FROM timeseries WHERE gk_id IS NOT NULL GROUP BY gk_id HAVING count(*) > 1),
     g AS (SELECT gk_id, count(*) AS n_plan_rows FROM gkdetails WHERE gk_id IS NOT NULL GROUP BY gk_id)
SELECT v.gk_id, n_visit_rows, n_distinct_visit_ids, coalesce(n_plan_rows, 0) AS n_plan_rows,
       coalesce(n_plan_rows, 0) * n_visit_rows AS n_joined_rows
FROM v LEFT JOIN g USING (gk_id)
