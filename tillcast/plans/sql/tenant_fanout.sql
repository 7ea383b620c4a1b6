-- Reference result of the tenant fanout job.
WITH scan AS (
    SELECT DISTINCT client_id FROM tenant_configs
    WHERE client_id IS NOT NULL AND regexp_full_match(client_id, '[a-z0-9_]{1,100}') AND client_id NOT IN ('TEMPLATE_DEFAULT')
) SELECT b.* FROM bills b WHERE b.client_id IN (SELECT client_id FROM scan)
