, svc AS (SELECT service_name, SUM(cost_amount) AS cost FROM canonical GROUP BY service_name),
agg AS (SELECT SUM(cost) AS t,
               COALESCE(SUM(cost) FILTER (WHERE contains(service_name, 'RDS') OR contains(service_name, 'Relational Database')), 0) AS r1,
               COALESCE(SUM(cost) FILTER (WHERE contains(service_name, 'S3') AND NOT contains(service_name, 'Glacier')), 0) AS r2,
               COALESCE(SUM(cost) FILTER (WHERE contains(service_name, 'Support')), 0) AS r3,
               COALESCE(SUM(cost) FILTER (WHERE contains(service_name, 'EC2')), 0) AS r4,
               arg_min(service_name, (-cost, service_name)) AS top_name, MAX(cost) AS top_cost FROM svc),
shares AS (SELECT *, CASE WHEN t > 0 THEN CAST(r1 AS DOUBLE) / CAST(t AS DOUBLE) * 100 ELSE 0.0 END AS s1,
                     CASE WHEN t > 0 THEN CAST(r2 AS DOUBLE) / CAST(t AS DOUBLE) * 100 ELSE 0.0 END AS s2,
                     CASE WHEN t > 0 THEN CAST(r3 AS DOUBLE) / CAST(t AS DOUBLE) * 100 ELSE 0.0 END AS s3,
                     CASE WHEN t > 0 THEN CAST(r4 AS DOUBLE) / CAST(t AS DOUBLE) * 100 ELSE 0.0 END AS s4,
                     CASE WHEN t > 0 THEN CAST(top_cost AS DOUBLE) / CAST(t AS DOUBLE) * 100 ELSE 0.0 END AS s5
           FROM agg)
SELECT * FROM (
    SELECT 1 AS rule, 'RDS' AS service, 'alto' AS impact, 20 AS estimated_saving_percent, 'reserved_instances' AS category, s1 AS share_pct FROM shares WHERE s1 > 20
    UNION ALL SELECT 2, 'S3', 'medio', 30, 'storage_optimization', s2 FROM shares WHERE s2 > 15
    UNION ALL SELECT 3, 'Support', 'medio', 50, 'support_optimization', s3 FROM shares WHERE s3 > 5
    UNION ALL SELECT 4, 'EC2', 'alto', 15, 'compute_optimization', s4 FROM shares WHERE s4 > 25
    UNION ALL SELECT 5, top_name, 'alto', 10, 'cost_concentration', s5 FROM shares WHERE round(s5, 2) > 40)
