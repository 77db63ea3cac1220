, a AS (SELECT MAX(usage_date) AS anchor FROM canonical),
w AS (SELECT CAST(date_trunc('month', anchor) - INTERVAL 2 MONTH AS DATE) AS s, CAST(last_day(anchor) AS DATE) AS e FROM a)
SELECT s AS start_date, e AS end_date, CAST(e - s + 1 AS INTEGER) AS days FROM w
