, svc AS (SELECT service_name, SUM(cost_amount) AS exact FROM canonical GROUP BY 1 HAVING SUM(cost_amount) > 0),
top AS (SELECT service_name, exact FROM svc ORDER BY exact DESC, service_name COLLATE "C" LIMIT 5)
SELECT (SELECT COUNT(DISTINCT usage_date) FROM canonical) AS n_dates,
       CAST(ROUND(COALESCE((SELECT SUM(cost_amount) FROM canonical), 0), 2) AS DECIMAL(38, 2)) AS total_cost,
       (SELECT COALESCE(list({'service_name': service_name, 'cost': CAST(ROUND(exact, 2) AS DECIMAL(38, 2))}
                             ORDER BY exact DESC, service_name COLLATE "C"), []) FROM top) AS top_services
