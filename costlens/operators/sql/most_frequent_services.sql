, daily AS (SELECT usage_date, service_name, SUM(cost_amount) AS cost FROM canonical
            WHERE usage_date IS NOT NULL GROUP BY usage_date, service_name),
active AS (SELECT service_name, COUNT(*) FILTER (WHERE cost > 0) AS active_dates FROM daily GROUP BY service_name)
SELECT ROW_NUMBER() OVER (ORDER BY active_dates DESC, service_name COLLATE "C") AS rank, service_name, active_dates,
       (SELECT COUNT(DISTINCT usage_date) FROM canonical WHERE usage_date IS NOT NULL) AS dates_examined
FROM active WHERE active_dates > 0
ORDER BY rank LIMIT 10
