SELECT line_id, usage_date, cloud_provider, account_scope, service_name, cost_amount FROM canonical
WHERE usage_date >= (SELECT CAST(MAX(usage_date) - INTERVAL 3 MONTH AS DATE) FROM canonical)
