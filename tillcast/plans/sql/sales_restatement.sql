-- Reference result of the sales restatement job.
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
),
sides AS (
    SELECT client_id, bill_open_date_time, bill_total, 1 AS reported FROM bills
    UNION ALL
    SELECT client_id, bill_open_date_time, bill_total, 0 FROM ranked WHERE rn = 1 AND source <> 'delete'
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$')
                 AND CAST(substr(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2), 1, 2) AS INTEGER) <= 23
                THEN try_cast(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1) || ' '
                              || regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2) AS TIMESTAMP)
           END AS open_time
    FROM sides
)
SELECT client_id, CAST(open_time AS DATE) AS date,
       round(coalesce(sum(CASE WHEN reported = 1 THEN bill_total END), 0), 2) AS reported_sales,
       round(coalesce(sum(CASE WHEN reported = 0 THEN bill_total END), 0), 2) AS current_sales,
       round(round(coalesce(sum(CASE WHEN reported = 0 THEN bill_total END), 0), 2)
             - round(coalesce(sum(CASE WHEN reported = 1 THEN bill_total END), 0), 2), 2) AS difference,
       sum(reported)::BIGINT AS reported_rows, sum(1 - reported)::BIGINT AS current_bills
FROM parsed WHERE open_time IS NOT NULL GROUP BY 1, 2
