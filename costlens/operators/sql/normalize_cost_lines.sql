SELECT line_id, source_file, usage_date, month, cloud_provider, account_scope, account_name, service_name,
       service_category, cost_amount, currency, region, tags
FROM canonical
