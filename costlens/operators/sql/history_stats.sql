, hist AS (SELECT CAST(date_trunc('month', usage_date) AS DATE) AS m, SUM(cost_amount) AS cost
           FROM canonical WHERE usage_date IS NOT NULL GROUP BY 1 HAVING SUM(cost_amount) > 0),
s AS (SELECT COUNT(*) AS n, AVG(CAST(cost AS DOUBLE)) AS mean_cost,
             CASE WHEN COUNT(*) >= 2 THEN STDDEV_SAMP(CAST(cost AS DOUBLE)) END AS std_cost,
             MIN(CAST(cost AS DOUBLE)) AS min_cost, MAX(CAST(cost AS DOUBLE)) AS max_cost FROM hist)
SELECT CASE WHEN n > 0 THEN n END AS months, mean_cost, std_cost, min_cost, max_cost,
       CASE WHEN std_cost IS NOT NULL THEN greatest(mean_cost - 2 * std_cost, 0.0) END AS lower_bound,
       CASE WHEN std_cost IS NOT NULL THEN mean_cost + 2 * std_cost END AS upper_bound
FROM s
