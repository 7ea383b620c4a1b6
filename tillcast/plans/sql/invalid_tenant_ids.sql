-- Reference result of the invalid tenant ids job.
SELECT doc_id, client_id, CASE WHEN client_id IS NULL THEN 'null' ELSE 'invalid' END AS reason
FROM tenant_configs WHERE client_id IS NULL OR NOT regexp_full_match(client_id, '[a-z0-9_]{1,100}')
