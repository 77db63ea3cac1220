, dated AS (SELECT * FROM canonical WHERE usage_date IS NOT NULL),
bounds AS (SELECT CAST(date_trunc('month', MIN(usage_date)) AS DATE) AS lo, CAST(date_trunc('month', MAX(usage_date)) AS DATE) AS hi
           FROM dated),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM bounds WHERE lo IS NOT NULL),
sums AS (SELECT CAST(date_trunc('month', usage_date) AS DATE) AS m, SUM(cost_amount) AS cost FROM dated GROUP BY 1),
dense AS (SELECT 'total' AS series, CAST(last_day(cal.m) AS DATE) AS month_end,
                 CAST(COALESCE(sums.cost, 0) AS DECIMAL(38, 10)) AS cost
          FROM cal LEFT JOIN sums USING (m))
, svc AS (SELECT service_name, SUM(cost_amount) AS cost FROM canonical GROUP BY 1),
daily AS (SELECT usage_date, SUM(cost_amount) AS cost FROM dated GROUP BY 1),
monthly AS (SELECT month, SUM(cost_amount) AS mcost FROM canonical WHERE usage_date IS NOT NULL GROUP BY month),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY month DESC) AS rn FROM monthly),
shares AS (SELECT service_name, CAST(ROUND(cost, 2) AS DECIMAL(38, 2)) AS c,
                  CASE WHEN SUM(cost) OVER () > 0
                       THEN ROUND(CAST(cost AS DOUBLE) / CAST(SUM(cost) OVER () AS DOUBLE) * 100, 2) ELSE 0.0 END AS p
           FROM svc),
top5 AS (SELECT * FROM shares ORDER BY p DESC, service_name COLLATE "C" LIMIT 5)
SELECT CAST(ROUND(COALESCE((SELECT SUM(cost) FROM daily), 0), 2) AS DECIMAL(38, 2)) AS total_cost,
       CAST(ROUND(COALESCE((SELECT AVG(cost) FROM daily), 0), 2) AS DECIMAL(38, 2)) AS average_cost,
       CAST(ROUND(COALESCE((SELECT MAX(cost) FROM daily), 0), 2) AS DECIMAL(38, 2)) AS max_cost,
       CAST(ROUND(COALESCE((SELECT MIN(cost) FROM daily), 0), 2) AS DECIMAL(38, 2)) AS min_cost,
       (SELECT strftime(arg_min(month_end, (-cost, month_end)), '%Y-%m') FROM dense) AS peak_month,
       (SELECT strftime(arg_min(month_end, (cost, month_end)), '%Y-%m') FROM dense) AS lowest_month,
       (SELECT arg_min(service_name, (-cost, service_name)) FROM svc) AS peak_service,
       (SELECT arg_min(service_name, (cost, service_name)) FROM svc) AS lowest_service,
       (SELECT CASE WHEN p.mcost IS NOT NULL AND p.mcost <> 0
                    THEN ROUND(CAST(l.mcost - p.mcost AS DOUBLE) / CAST(p.mcost AS DOUBLE) * 100, 2) ELSE 0.0 END
        FROM (SELECT 1) one LEFT JOIN ranked l ON l.rn = 1 LEFT JOIN ranked p ON p.rn = 2) AS mom_pct,
       (SELECT COALESCE(list({'service_name': service_name, 'cost': c, 'percent': p}
                             ORDER BY p DESC, service_name COLLATE "C"), []) FROM top5) AS top_shares
