WITH cells AS (
    UNPIVOT (SELECT id, file_id, servi_o, ec2_inst_ncias, s3, rds, "lambda", cloudwatch, vpc, support_business,
                    data_transfer, dynamodb, route_53, glacier FROM legacy_costs)
    ON ec2_inst_ncias, s3, rds, "lambda", cloudwatch, vpc, support_business, data_transfer, dynamodb, route_53, glacier
    INTO NAME service_name VALUE cell
),
typed AS (SELECT id, file_id,
                 CASE WHEN regexp_full_match(substr(servi_o, 1, 10), '\d{4}-\d{2}-\d{2}')
                      THEN TRY_CAST(substr(servi_o, 1, 10) AS DATE) END AS usage_date,
                 service_name,
                 CASE WHEN regexp_full_match(trim(cell), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                      THEN TRY_CAST(trim(cell) AS DECIMAL(28, 10)) END AS amount
          FROM cells)
SELECT id, file_id, usage_date, service_name, amount AS cost_amount FROM typed
WHERE usage_date IS NOT NULL AND amount > 0
