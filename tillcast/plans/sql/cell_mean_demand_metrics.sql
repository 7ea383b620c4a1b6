-- Reference result of the cell mean demand metrics job.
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
demand AS (
    SELECT client_id, bill_date AS date, daypart, count(bill_id) AS total_bills,
           CAST(isodow(bill_date) - 1 AS INTEGER) AS day_of_week
    FROM operating GROUP BY client_id, bill_date, daypart
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY client_id ORDER BY date DESC) <= 7 AS is_test FROM demand
),
train AS (SELECT * FROM ranked WHERE NOT is_test),
cellm AS (SELECT client_id, day_of_week, daypart, avg(total_bills) AS m FROM train GROUP BY ALL),
dpm AS (SELECT client_id, daypart, avg(total_bills) AS m FROM train GROUP BY ALL),
tm AS (SELECT client_id, avg(total_bills) AS m FROM train GROUP BY ALL),
model AS (
    SELECT tm.client_id, g.dow AS day_of_week, d.daypart,
           coalesce(c.m, p.m, tm.m) AS predicted_bills,
           CASE WHEN c.m IS NOT NULL THEN 'cell' WHEN p.m IS NOT NULL THEN 'daypart' ELSE 'tenant' END AS level
    FROM tm CROSS JOIN range(0, 7) g(dow)
    CROSS JOIN (VALUES ('Breakfast'), ('Lunch'), ('Dinner')) d(daypart)
    LEFT JOIN cellm c ON c.client_id = tm.client_id AND c.day_of_week = g.dow AND c.daypart = d.daypart
    LEFT JOIN dpm p ON p.client_id = tm.client_id AND p.daypart = d.daypart
),
scored AS (
    SELECT r.client_id, CAST(r.total_bills AS DOUBLE) AS y, m.predicted_bills AS p
    FROM ranked r JOIN model m ON m.client_id = r.client_id AND m.day_of_week = r.day_of_week AND m.daypart = r.daypart
    WHERE r.is_test
),
metrics AS (
    SELECT client_id, count(*) AS test_rows,
           avg(abs(y - p)) AS mae,
           avg((y - p) * (y - p)) AS mse,
           sqrt(avg((y - p) * (y - p))) AS rmse,
           CASE WHEN count(*) < 2 THEN NULL
                WHEN var_pop(y) * count(*) = 0 THEN CASE WHEN max(abs(y - p)) = 0 THEN 1.0 ELSE 0.0 END
                ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
           avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape
    FROM scored GROUP BY client_id
)
SELECT client_id, CAST(test_rows AS BIGINT) AS test_rows, mae, mse, rmse, r2, mape, r2 AS confidence_score FROM metrics
