SELECT currency, month, CAST(ROUND(SUM(cost_amount), 2) AS DECIMAL(38, 2)) AS cost, COUNT(*) AS lines
FROM canonical GROUP BY currency, month
