-- Passes when every recorded run belongs to a pipeline the scheduler knows.
SELECT count(*) = 0 AS ok
FROM dag_runs AS r
LEFT ANTI JOIN dags AS d ON r.dag_id = d.dag_id
