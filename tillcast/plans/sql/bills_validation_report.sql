-- Reference result of the bills validation report job.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$')
                 AND CAST(substr(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2), 1, 2) AS INTEGER) <= 23
                THEN try_cast(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1) || ' '
                              || regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2) AS TIMESTAMP)
           END AS open_time
    FROM bills
),
distinct_rows AS (
    SELECT client_id, count(*) AS d FROM (SELECT DISTINCT client_id, bill_id, business_day, bill_created_by, bill_total,
        bill_open_date_time, date_key, ingested_at FROM bills) GROUP BY client_id
),
ids AS (
    SELECT client_id, count(*) FILTER (WHERE n > 1) AS repeated_ids
    FROM (SELECT client_id, bill_id, count(*) AS n FROM bills WHERE bill_id IS NOT NULL GROUP BY ALL) GROUP BY client_id
),
base AS (
    SELECT client_id, count(*) AS rows,
           count(*) FILTER (WHERE bill_id IS NULL) AS null_bill_id,
           count(*) FILTER (WHERE open_time IS NULL) AS invalid_open_time,
           count(*) FILTER (WHERE bill_total IS NULL) AS null_total,
           count(*) FILTER (WHERE bill_total < 0) AS negative_total,
           count(*) FILTER (WHERE bill_total = 0) AS zero_total,
           count(*) FILTER (WHERE bill_created_by IS NULL) AS null_employee,
           count(*) FILTER (WHERE open_time IS NOT NULL AND ingested_at > open_time + INTERVAL 172800 SECOND) AS late_rows
    FROM parsed GROUP BY client_id
)
SELECT b.client_id, b.rows, b.null_bill_id, b.invalid_open_time, b.null_total, b.negative_total, b.zero_total,
       b.null_employee, b.rows - d.d AS repeated_rows, coalesce(i.repeated_ids, 0) AS repeated_ids, b.late_rows
FROM base b JOIN distinct_rows d USING (client_id) LEFT JOIN ids i USING (client_id)
