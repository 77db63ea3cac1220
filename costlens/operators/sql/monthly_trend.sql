SELECT month,
       CAST(ROUND(aws, 2) AS DECIMAL(38, 2)) AS "AWS", CAST(ROUND(oci, 2) AS DECIMAL(38, 2)) AS "OCI",
       CAST(ROUND(azure, 2) AS DECIMAL(38, 2)) AS "AZURE", CAST(ROUND(aws + oci + azure, 2) AS DECIMAL(38, 2)) AS total
FROM (SELECT month,
             COALESCE(SUM(cost_amount) FILTER (WHERE cloud_provider = 'AWS'), 0) AS aws,
             COALESCE(SUM(cost_amount) FILTER (WHERE cloud_provider = 'OCI'), 0) AS oci,
             COALESCE(SUM(cost_amount) FILTER (WHERE cloud_provider = 'AZURE'), 0) AS azure
      FROM canonical GROUP BY month) t
