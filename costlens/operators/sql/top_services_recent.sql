, anchor AS (SELECT MAX(usage_date) AS a FROM canonical),
win AS (SELECT CAST(date_trunc('month', a) - INTERVAL 5 MONTH AS DATE) AS lo, CAST(last_day(a) AS DATE) AS hi FROM anchor)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cost DESC, cloud_provider COLLATE "C", service_name COLLATE "C") AS INTEGER) AS rank,
       cloud_provider, service_name, CAST(ROUND(cost, 2) AS DECIMAL(38, 2)) AS cost
FROM (SELECT cloud_provider, service_name, SUM(cost_amount) AS cost FROM canonical, win
      WHERE usage_date BETWEEN win.lo AND win.hi GROUP BY cloud_provider, service_name) t
ORDER BY rank LIMIT 10
