SELECT CAST(ROUND(COALESCE(SUM(cost_amount), 0), 2) AS DECIMAL(38, 2)) AS total_cost FROM canonical
