SELECT usage_date, SUM(cost_amount) AS cost FROM canonical WHERE usage_date IS NOT NULL GROUP BY usage_date
