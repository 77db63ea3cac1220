, monthly AS (SELECT month, SUM(cost_amount) AS cost FROM canonical WHERE usage_date IS NOT NULL GROUP BY month),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY month DESC) AS r FROM monthly)
SELECT CAST(ROUND(COALESCE(AVG(cost) FILTER (WHERE r <= 3), 0), 2) AS DECIMAL(38, 2)) AS forecast,
       CAST(LEAST(COUNT(*), 3) AS INTEGER) AS months_used
FROM ranked
