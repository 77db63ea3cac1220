SELECT line_id, usage_date, cloud_provider, account_scope, service_name, cost_amount FROM canonical
