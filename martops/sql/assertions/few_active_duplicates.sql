-- Passes when no employee name has more than one live (not soft-deleted) row.
SELECT count(*) = 0 AS ok
FROM (
    SELECT name
    FROM employees
    WHERE deleted_at IS NULL AND name IS NOT NULL
    GROUP BY name
    HAVING count(*) > 1
) AS repeated
