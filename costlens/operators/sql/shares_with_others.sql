, svc AS (SELECT service_name, SUM(cost_amount) AS exact FROM canonical GROUP BY 1),
shares AS (SELECT service_name, exact, CAST(ROUND(exact, 2) AS DECIMAL(38, 2)) AS cost,
                  CASE WHEN SUM(exact) OVER () > 0
                       THEN ROUND(CAST(exact AS DOUBLE) / CAST(SUM(exact) OVER () AS DOUBLE) * 100, 2) ELSE 0.0 END
                      AS percent FROM svc),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY percent DESC, cost DESC, service_name COLLATE "C") AS rn FROM shares)
SELECT service_name AS label, cost, percent FROM ranked WHERE rn <= 10
UNION ALL
SELECT 'Outros', CAST(ROUND(SUM(exact), 2) AS DECIMAL(38, 2)), ROUND(SUM(percent), 2) FROM ranked WHERE rn > 10
HAVING COUNT(*) > 0
