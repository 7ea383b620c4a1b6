-- Reference result of the weekly run job.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$')
                 AND CAST(substr(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2), 1, 2) AS INTEGER) <= 23
                THEN try_cast(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1) || ' '
                              || regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2) AS TIMESTAMP)
           END AS open_time
    FROM bills
),
operating AS (
    SELECT client_id, bill_id, bill_created_by AS employee_id, open_time,
           CAST(open_time AS DATE) AS bill_date,
           CAST(isodow(open_time) - 1 AS INTEGER) AS day_of_week,
           CASE WHEN hour(open_time) BETWEEN 6 AND 10 THEN 'Breakfast'
                WHEN hour(open_time) BETWEEN 11 AND 15 THEN 'Lunch'
                WHEN hour(open_time) BETWEEN 16 AND 23 THEN 'Dinner' END AS daypart
    FROM parsed
    WHERE open_time IS NOT NULL AND hour(open_time) >= 6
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
scan AS (
    SELECT DISTINCT client_id FROM tenant_configs
    WHERE client_id IS NOT NULL AND regexp_full_match(client_id, '[a-z0-9_]{1,100}') AND client_id NOT IN ('TEMPLATE_DEFAULT')
),
demand AS (
    SELECT client_id, bill_date, daypart, dense_rank() OVER (PARTITION BY client_id ORDER BY bill_date DESC) > 7 AS trains
    FROM (SELECT DISTINCT client_id, bill_date, daypart FROM operating)
),
days AS (SELECT client_id, count(*) AS n FROM daily GROUP BY ALL),
slots AS (SELECT client_id, count(*) AS n, sum(trains::INTEGER) AS train_rows FROM demand GROUP BY ALL),
counts AS (
    SELECT client_id, coalesce(days.n, 0) AS observed_days, greatest(coalesce(days.n, 0) - 36, 0) AS sales_train_rows,
           CASE WHEN days.n >= 43 THEN 7 ELSE 0 END AS forecast_rows, coalesce(slots.train_rows, 0)::BIGINT AS demand_train_rows,
           CASE WHEN slots.train_rows > 0 THEN 21 ELSE 0 END AS plan_rows, coalesce(slots.n, 0) AS demand_slots
    FROM scan LEFT JOIN days USING (client_id) LEFT JOIN slots USING (client_id)
)
SELECT client_id, observed_days, sales_train_rows, forecast_rows,
       CASE WHEN forecast_rows = 7 THEN 'forecast' WHEN sales_train_rows > 0 THEN 'trained'
            WHEN observed_days > 0 THEN 'short_history' ELSE 'no_history' END AS sales_status,
       demand_train_rows, plan_rows,
       CASE WHEN plan_rows = 21 THEN 'planned' WHEN demand_slots > 0 THEN 'short_history' ELSE 'no_history' END AS staffing_status
FROM counts
