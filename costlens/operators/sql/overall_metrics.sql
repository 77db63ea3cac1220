SELECT CAST(ROUND(COALESCE(SUM(cost), 0), 2) AS DECIMAL(38, 2)) AS total_cost,
       CAST(ROUND(COALESCE(AVG(cost), 0), 2) AS DECIMAL(38, 2)) AS average_cost,
       CAST(ROUND(COALESCE(MAX(cost), 0), 2) AS DECIMAL(38, 2)) AS max_cost,
       CAST(ROUND(COALESCE(MIN(cost), 0), 2) AS DECIMAL(38, 2)) AS min_cost
FROM (SELECT usage_date, SUM(cost_amount) AS cost FROM canonical WHERE usage_date IS NOT NULL GROUP BY usage_date) d
