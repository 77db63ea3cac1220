, sums AS (SELECT cloud_provider, service_category, service_name, SUM(cost_amount) AS exact FROM canonical
           GROUP BY 1, 2, 3),
top AS (SELECT service_name FROM sums
        ORDER BY exact DESC, cloud_provider COLLATE "C", service_category COLLATE "C", service_name COLLATE "C" LIMIT 30),
folded AS (SELECT cloud_provider, service_category,
                  CASE WHEN service_name IN (SELECT service_name FROM top) THEN service_name ELSE 'Outros' END
                      AS service_name, exact FROM sums)
SELECT cloud_provider, service_category, service_name, CAST(ROUND(SUM(exact), 2) AS DECIMAL(38, 2)) AS cost
FROM folded GROUP BY 1, 2, 3
