SELECT MIN(usage_date) AS min_date, MAX(usage_date) AS max_date, MIN(usage_date) AS range_start,
       MAX(usage_date) AS range_end
FROM canonical
