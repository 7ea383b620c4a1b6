-- Reference result of the tenant exclude job.
SELECT DISTINCT client_id FROM tenant_configs WHERE client_id IS NOT NULL AND client_id NOT IN ('TEMPLATE_DEFAULT', 'demo_sandbox')
