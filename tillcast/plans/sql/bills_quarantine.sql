-- Reference result of the bills quarantine job.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$')
                 AND CAST(substr(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2), 1, 2) AS INTEGER) <= 23
                THEN try_cast(regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1) || ' '
                              || regexp_extract(bill_open_date_time, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 2) AS TIMESTAMP)
           END AS open_time
    FROM bills
)
SELECT client_id, bill_id, business_day, bill_created_by, bill_total, bill_open_date_time, date_key, ingested_at,
       CASE WHEN bill_id IS NULL THEN 'null_bill_id' ELSE 'invalid_open_time' END AS reason
FROM parsed WHERE bill_id IS NULL OR open_time IS NULL
