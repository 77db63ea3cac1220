SELECT ROW_NUMBER() OVER (ORDER BY month = 'Sem data', month) AS position, month,
       CAST(ROUND(cost, 2) AS DECIMAL(38, 2)) AS cost
FROM (SELECT month, SUM(cost_amount) AS cost FROM canonical GROUP BY month) t
