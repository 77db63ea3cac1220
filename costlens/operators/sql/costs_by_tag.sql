, tagged AS (
  SELECT month, cost_amount,
         CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags, '$.team') = 'VARCHAR' THEN json_extract_string(tags, '$.team') END END AS value
  FROM canonical),
sums AS (
  SELECT month, CASE WHEN trim(value) <> '' THEN value END AS tag_value, SUM(cost_amount) AS cost
  FROM tagged GROUP BY 1, 2),
months AS (SELECT month, SUM(cost) AS total FROM sums GROUP BY month)
SELECT month, tag_value, CAST(ROUND(cost, 2) AS DECIMAL(38, 2)) AS cost,
       CASE WHEN total > 0 THEN ROUND(CAST(cost AS DOUBLE) / CAST(total AS DOUBLE) * 100, 2) ELSE 0.0 END AS percent
FROM sums JOIN months USING (month)
