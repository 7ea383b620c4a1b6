-- Reference result of the daily sales job.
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
daily_cal AS (
    SELECT client_id, date, total_sales,
           CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
           CAST(day(date) AS INTEGER) AS day_of_month, CAST(weekofyear(date) AS INTEGER) AS week_of_year
    FROM daily
) SELECT * FROM daily_cal
