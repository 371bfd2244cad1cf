-- Truthy when at least one event API page was fetched successfully.
SELECT count(*) AS ok_pages
FROM event_pages
WHERE status_code = 200
