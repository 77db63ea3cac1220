, monthly AS (SELECT month, SUM(cost_amount) AS cost FROM canonical WHERE usage_date IS NOT NULL GROUP BY month),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY month DESC) AS rn FROM monthly),
k AS (SELECT COALESCE((SELECT SUM(cost_amount) FROM canonical), 0) AS total,
             (SELECT MAX(usage_date) - MIN(usage_date) + 1 FROM canonical) AS days,
             (SELECT arg_min(month, (-cost, month)) FROM monthly) AS max_month,
             (SELECT arg_min(month, (cost, month)) FROM monthly) AS min_month,
             (SELECT cost FROM r WHERE rn = 1) AS last_cost, (SELECT cost FROM r WHERE rn = 2) AS prev_cost,
             (SELECT SUM(cost) / COUNT(*) FROM r WHERE rn <= 3) AS recent)
SELECT CAST(ROUND(total, 2) AS DECIMAL(38, 2)) AS total_cost,
       CAST(ROUND(total / COALESCE(days, 1), 2) AS DECIMAL(38, 2)) AS avg_daily,
       COALESCE(max_month, '-') AS max_month, COALESCE(min_month, '-') AS min_month,
       CASE WHEN prev_cost IS NOT NULL AND prev_cost <> 0
            THEN ROUND(CAST(last_cost - prev_cost AS DOUBLE) / CAST(prev_cost AS DOUBLE) * 100, 2) ELSE 0.0 END
           AS mom_delta_pct,
       CAST(ROUND(COALESCE(recent, 0), 2) AS DECIMAL(38, 2)) AS forecast_next_month
FROM k
