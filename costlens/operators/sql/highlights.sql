, dated AS (SELECT * FROM canonical WHERE usage_date IS NOT NULL),
bounds AS (SELECT CAST(date_trunc('month', MIN(usage_date)) AS DATE) AS lo, CAST(date_trunc('month', MAX(usage_date)) AS DATE) AS hi
           FROM dated),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM bounds WHERE lo IS NOT NULL),
sums AS (SELECT CAST(date_trunc('month', usage_date) AS DATE) AS m, SUM(cost_amount) AS cost FROM dated GROUP BY 1),
dense AS (SELECT 'total' AS series, CAST(last_day(cal.m) AS DATE) AS month_end,
                 CAST(COALESCE(sums.cost, 0) AS DECIMAL(38, 10)) AS cost
          FROM cal LEFT JOIN sums USING (m))
, svc AS (SELECT service_name, SUM(cost_amount) AS cost FROM canonical GROUP BY 1)
SELECT (SELECT arg_min(service_name, (-cost, service_name)) FROM svc) AS peak_service,
       (SELECT arg_min(service_name, (cost, service_name)) FROM svc) AS lowest_service,
       (SELECT strftime(arg_min(month_end, (-cost, month_end)), '%Y-%m') FROM dense) AS peak_month,
       (SELECT strftime(arg_min(month_end, (cost, month_end)), '%Y-%m') FROM dense) AS lowest_month
