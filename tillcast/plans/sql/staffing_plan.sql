-- Reference result of the staffing plan job.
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
shifts AS (
    SELECT client_id, bill_date AS date, daypart, employee_id, count(DISTINCT bill_id) AS bills_per_employee
    FROM operating WHERE employee_id IS NOT NULL GROUP BY ALL
),
productivity AS (
    SELECT client_id, daypart, avg(bills_per_employee) AS avg_bills_per_staff FROM shifts GROUP BY ALL
),
staff AS (
    SELECT client_id, count(DISTINCT employee_id) + max(CASE WHEN employee_id IS NULL THEN 1 ELSE 0 END) AS headcount
    FROM operating GROUP BY ALL
),
origins AS (
    SELECT client_id, max(bill_date) AS staffing_origin FROM operating GROUP BY ALL
),
slots AS (
    SELECT o.client_id, CAST(o.staffing_origin + CAST(k AS INTEGER) AS DATE) AS date, d.daypart,
           CAST(3 * (k - 1) + d.pos AS INTEGER) AS slot,
           CAST(isodow(o.staffing_origin + CAST(k AS INTEGER)) - 1 AS INTEGER) AS day_of_week
    FROM origins o, range(1, 8) r(k),
         (VALUES ('Breakfast', 1), ('Lunch', 2), ('Dinner', 3)) d(daypart, pos)
),
chosen AS (
    SELECT DISTINCT client_id FROM tenant_configs
    WHERE client_id IS NOT NULL AND regexp_full_match(client_id, '[a-z0-9_]{1,100}') AND client_id NOT IN ('TEMPLATE_DEFAULT')
)
SELECT s.client_id, s.date, s.daypart, m.predicted_bills,
       CASE WHEN p.avg_bills_per_staff IS NULL THEN NULL
                WHEN p.avg_bills_per_staff = 0 THEN CASE WHEN m.predicted_bills > 0 THEN h.headcount
                                                        WHEN m.predicted_bills < 0 THEN 1 END
                ELSE least(greatest(CAST(ceil(round(m.predicted_bills / p.avg_bills_per_staff, 9)) AS BIGINT), 1),
                           h.headcount) END AS required_staff
FROM slots s
JOIN model m ON m.client_id = s.client_id AND m.day_of_week = s.day_of_week AND m.daypart = s.daypart
LEFT JOIN productivity p ON p.client_id = s.client_id AND p.daypart = s.daypart
LEFT JOIN staff h ON h.client_id = s.client_id
WHERE s.client_id IN (SELECT client_id FROM chosen)
