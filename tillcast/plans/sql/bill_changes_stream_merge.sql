-- Reference result of the bill changes stream merge job.
WITH events AS (
    SELECT client_id, bill_id, business_day, bill_created_by, bill_total, bill_open_date_time, date_key,
           ingested_at AS version_at, 'landed' AS source, 0 AS priority
    FROM bills WHERE bill_id IS NOT NULL
    UNION ALL
    SELECT client_id, bill_id, business_day, bill_created_by, bill_total, bill_open_date_time, date_key,
           changed_at AS version_at, change_type AS source, 1 AS priority
    FROM bill_updates
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, bill_id ORDER BY version_at DESC, priority DESC) AS rn
    FROM events
)
SELECT client_id, bill_id, business_day, bill_created_by, bill_total, bill_open_date_time, date_key, version_at, source
FROM ranked WHERE rn = 1 AND source <> 'delete'
