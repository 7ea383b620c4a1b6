-- Reference result of the sales features as known job.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$')
                 AND CAST(substr(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2), 1, 2) AS INTEGER) <= 23
                THEN try_cast(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1) || ' '
                              || regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2) AS TIMESTAMP)
           END AS open_time
    FROM bills
),
daily AS (
    SELECT client_id, CAST(open_time AS DATE) AS date,
           round(coalesce(sum(bill_total), 0), 2) AS total_sales
    FROM parsed WHERE open_time IS NOT NULL
    GROUP BY 1, 2
),
landed AS (
    SELECT client_id, CAST(open_time AS DATE) AS date, ingested_at, bill_total
    FROM parsed WHERE open_time IS NOT NULL
),
known AS (
    SELECT d.client_id, d.date, l.date AS earlier, round(coalesce(sum(l.bill_total), 0), 2) AS known_sales
    FROM daily d JOIN landed l ON l.client_id = d.client_id AND l.date < d.date AND l.ingested_at < d.date
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, date ORDER BY earlier DESC) AS n FROM known
),
features AS (
    SELECT client_id, date,
           max(known_sales) FILTER (n = 1) AS lag_1, max(known_sales) FILTER (n = 7) AS lag_7,
           max(known_sales) FILTER (n = 14) AS lag_14,
           CASE WHEN max(n) >= 7 THEN avg(known_sales) FILTER (n <= 7) END AS rolling_mean_7,
           CASE WHEN max(n) >= 14 THEN avg(known_sales) FILTER (n <= 14) END AS rolling_mean_14,
           CASE WHEN max(n) >= 30 THEN avg(known_sales) FILTER (n <= 30) END AS rolling_mean_30,
           CASE WHEN max(n) >= 7 THEN stddev_samp(known_sales) FILTER (n <= 7) END AS rolling_std_7
    FROM ranked GROUP BY 1, 2
)
SELECT client_id, date, total_sales, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
       lag_1, lag_7, lag_14, rolling_mean_7, rolling_mean_14, rolling_mean_30, rolling_std_7
FROM daily LEFT JOIN features USING (client_id, date)
