SELECT account_scope, month, CAST(ROUND(SUM(cost_amount), 2) AS DECIMAL(38, 2)) AS cost
FROM canonical GROUP BY account_scope, month
