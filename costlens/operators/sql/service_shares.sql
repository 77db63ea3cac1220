SELECT service_name, CAST(ROUND(cost, 2) AS DECIMAL(38, 2)) AS cost,
       CASE WHEN SUM(cost) OVER () > 0 THEN ROUND(CAST(cost AS DOUBLE) / CAST(SUM(cost) OVER () AS DOUBLE) * 100, 2)
            ELSE 0.0 END AS percent
FROM (SELECT service_name, SUM(cost_amount) AS cost FROM canonical GROUP BY service_name) t
