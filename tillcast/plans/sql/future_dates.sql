-- Reference result of the future dates job.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$')
                 AND CAST(substr(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2), 1, 2) AS INTEGER) <= 23
                THEN try_cast(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1) || ' '
                              || regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2) AS TIMESTAMP)
           END AS open_time
    FROM bills
),
s AS (SELECT client_id, max(CAST(open_time AS DATE)) AS origin FROM parsed WHERE open_time IS NOT NULL GROUP BY ALL)
SELECT client_id, CAST(k AS INTEGER) AS step, CAST(origin + CAST(k AS INTEGER) AS DATE) AS date,
       CAST(isodow(origin + CAST(k AS INTEGER)) - 1 AS INTEGER) AS day_of_week, CAST(month(origin + CAST(k AS INTEGER)) AS INTEGER) AS month
FROM s, range(1, 8) r(k)
