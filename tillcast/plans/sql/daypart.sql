-- Reference result of the daypart job.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$')
                 AND CAST(substr(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2), 1, 2) AS INTEGER) <= 23
                THEN try_cast(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1) || ' '
                              || regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2) AS TIMESTAMP)
           END AS open_time
    FROM bills
)
SELECT client_id, bill_id, CAST(hour(open_time) AS INTEGER) AS hour,
       CASE WHEN hour(open_time) BETWEEN 6 AND 10 THEN 'Breakfast' WHEN hour(open_time) BETWEEN 11 AND 15 THEN 'Lunch'
            WHEN hour(open_time) BETWEEN 16 AND 23 THEN 'Dinner' ELSE 'Other' END AS daypart FROM parsed
