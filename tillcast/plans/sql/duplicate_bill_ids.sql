-- Reference result of the duplicate bill ids job.
WITH versions AS (
    SELECT client_id, bill_id, count(*) AS n FROM (SELECT DISTINCT * FROM bills WHERE bill_id IS NOT NULL) GROUP BY ALL
)
SELECT b.client_id, b.bill_id, count(*) AS row_count, max(v.n) AS versions,
       min(b.ingested_at) AS first_ingested_at, max(b.ingested_at) AS last_ingested_at,
       count(DISTINCT b.bill_total) > 1 AS total_changed
FROM bills b JOIN versions v USING (client_id, bill_id)
WHERE b.bill_id IS NOT NULL GROUP BY b.client_id, b.bill_id HAVING count(*) > 1
