, pairs AS (SELECT DISTINCT 'service' AS dimension, service_name AS value FROM canonical
            UNION SELECT DISTINCT 'category', service_category FROM canonical
            UNION SELECT DISTINCT 'account', account_scope FROM canonical
            UNION SELECT DISTINCT 'region', region FROM canonical)
SELECT dimension, value, ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY value COLLATE "C") AS position
FROM pairs WHERE value IS NOT NULL
