SELECT ROW_NUMBER() OVER (ORDER BY cost DESC, service_name COLLATE "C") AS rank, service_name,
       CAST(ROUND(cost, 2) AS DECIMAL(38, 2)) AS cost
FROM (SELECT service_name, SUM(cost_amount) AS cost FROM canonical GROUP BY service_name HAVING SUM(cost_amount) > 0) t
ORDER BY rank LIMIT 10
