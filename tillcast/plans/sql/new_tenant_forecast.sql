-- Reference result of the new tenant forecast job.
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
scan AS (
    SELECT DISTINCT client_id FROM tenant_configs
    WHERE client_id IS NOT NULL AND regexp_full_match(client_id, '[a-z0-9_]{1,100}') AND client_id NOT IN ('TEMPLATE_DEFAULT')
),
history AS (SELECT * FROM daily_cal WHERE client_id IN (SELECT client_id FROM scan)),
tenants AS (
    SELECT client_id, count(*) AS days, avg(total_sales) AS mean_sales, max(date) AS last_date FROM history GROUP BY ALL
),
seen AS (
    SELECT day_of_week, avg(total_sales / mean_sales) AS factor
    FROM history JOIN tenants USING (client_id) WHERE days >= 43 AND mean_sales > 0 GROUP BY ALL
),
factors AS (SELECT d AS day_of_week, coalesce(factor, 1) AS factor FROM range(0, 7) r(d) LEFT JOIN seen ON day_of_week = d),
levels AS (
    SELECT client_id, last_date, sum(total_sales) / nullif(sum(factor), 0) AS level
    FROM history JOIN tenants USING (client_id) JOIN factors USING (day_of_week) WHERE days < 43 GROUP BY ALL
)
SELECT client_id, CAST(last_date + CAST(k AS INTEGER) AS DATE) AS date, level * factor AS predicted_sales
FROM levels, range(1, 8) r(k), factors
WHERE factors.day_of_week = isodow(last_date + CAST(k AS INTEGER)) - 1
