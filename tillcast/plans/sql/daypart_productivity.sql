-- Reference result of the daypart productivity job.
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
)
SELECT * FROM productivity
