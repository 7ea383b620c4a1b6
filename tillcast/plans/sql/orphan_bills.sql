-- Reference result of the orphan bills job.
SELECT client_id, count(*) AS bill_rows, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bills WHERE client_id NOT IN (SELECT client_id FROM tenant_configs WHERE client_id IS NOT NULL)
GROUP BY client_id
