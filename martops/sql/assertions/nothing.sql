-- Returns no row, so it always fails: a guard that the runner treats "no row" as failure.
SELECT dag_id
FROM dags
WHERE 1 = 0
