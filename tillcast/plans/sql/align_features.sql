-- Reference result of the feature alignment job.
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
seen AS (SELECT client_id, list(DISTINCT 'daypart_' || daypart) AS dayparts, max(bill_date) AS last_date FROM operating GROUP BY ALL),
layouts AS (
    SELECT client_id, last_date, ['day_of_week'] || list_filter(
        ['daypart_Breakfast', 'daypart_Dinner', 'daypart_Lunch'], lambda c: list_contains(dayparts, c)) AS feature_names
    FROM seen
),
slots AS (
    SELECT client_id, feature_names, CAST(last_date + CAST(k AS INTEGER) AS DATE) AS date, daypart
    FROM layouts, range(1, 8) r(k), (VALUES ('Breakfast'), ('Lunch'), ('Dinner')) d(daypart)
)
SELECT client_id, date, daypart, feature_names,
       list_transform(feature_names, lambda c: CASE WHEN c = 'day_of_week' THEN CAST(isodow(date) - 1 AS DOUBLE)
                                                    ELSE CAST(c = 'daypart_' || daypart AS DOUBLE) END) AS features
FROM slots
