, a AS (SELECT MAX(usage_date) AS anchor FROM canonical),
w AS (SELECT CAST(date_trunc('month', anchor) - INTERVAL 2 MONTH AS DATE) AS s, CAST(last_day(anchor) AS DATE) AS e FROM a)
SELECT line_id, usage_date, month, cloud_provider, account_scope, service_name, service_category, cost_amount
FROM canonical, w WHERE usage_date BETWEEN w.s AND w.e
