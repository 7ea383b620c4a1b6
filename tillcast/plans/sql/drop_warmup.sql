-- Reference result of the drop warmup job.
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
),
features AS (
    SELECT client_id, date, total_sales, day_of_week, month, day_of_month, week_of_year,
           lag(total_sales, 1) OVER (PARTITION BY client_id ORDER BY date) AS lag_1,
           lag(total_sales, 7) OVER (PARTITION BY client_id ORDER BY date) AS lag_7,
           CASE WHEN count(*) OVER (PARTITION BY client_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(total_sales) OVER (PARTITION BY client_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rolling_mean_7,
           CASE WHEN count(*) OVER (PARTITION BY client_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN stddev_samp(total_sales) OVER (PARTITION BY client_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rolling_std_7,
           lag(total_sales, 14) OVER (PARTITION BY client_id ORDER BY date) AS lag_14,
           CASE WHEN count(*) OVER (PARTITION BY client_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(total_sales) OVER (PARTITION BY client_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS rolling_mean_14,
           CASE WHEN count(*) OVER (PARTITION BY client_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg(total_sales) OVER (PARTITION BY client_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS rolling_mean_30
    FROM daily_cal
),
usable AS (
    SELECT * FROM features
    WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND rolling_mean_7 IS NOT NULL
      AND rolling_std_7 IS NOT NULL AND rolling_mean_14 IS NOT NULL AND rolling_mean_30 IS NOT NULL
),
positioned AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY client_id ORDER BY date DESC) AS INTEGER) AS from_end
    FROM usable
)
SELECT * EXCLUDE (from_end) FROM positioned
