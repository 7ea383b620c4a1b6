-- Reference result of the bills landing job.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$')
                 AND CAST(substr(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2), 1, 2) AS INTEGER) <= 23
                THEN try_cast(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1) || ' '
                              || regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2) AS TIMESTAMP)
           END AS open_time
    FROM bills
),
good AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, bill_id ORDER BY ingested_at DESC) AS rn
    FROM parsed WHERE bill_id IS NOT NULL AND open_time IS NOT NULL
)
SELECT client_id, bill_id, bill_created_by AS employee_id, open_time AS bill_open_date_time, bill_total,
       business_day, date_key, ingested_at
FROM good WHERE rn = 1
