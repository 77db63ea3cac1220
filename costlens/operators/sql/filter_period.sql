SELECT line_id, usage_date, month, cloud_provider, account_scope, service_name, service_category, cost_amount,
       currency, region
FROM canonical
