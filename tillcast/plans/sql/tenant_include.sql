-- Reference result of the tenant include job.
SELECT DISTINCT client_id FROM tenant_configs WHERE client_id IN ('bayside_taqueria_flagship')
