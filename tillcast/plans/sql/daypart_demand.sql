-- Reference result of the daypart demand job.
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
)
SELECT client_id, bill_date AS date, daypart, count(bill_id) AS total_bills, CAST(isodow(bill_date) - 1 AS INTEGER) AS day_of_week
FROM operating GROUP BY client_id, bill_date, daypart
