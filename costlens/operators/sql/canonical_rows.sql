-- Canonical cost rows of the raw billing lines (the prefix of every reference query).
WITH canonical AS (
    SELECT
        line_id,
        source_file,
        usage_date,
        COALESCE(strftime(usage_date, '%Y-%m'), 'Sem data') AS month,
        CASE WHEN cloud_provider IS NULL OR trim(cloud_provider) = '' THEN 'UNKNOWN'
             ELSE upper(trim(cloud_provider)) END AS cloud_provider,
        CASE WHEN account_id IS NULL OR trim(account_id) = '' THEN source_file ELSE account_id END AS account_scope,
        account_name,
        COALESCE(service_name, 'Serviço não informado') AS service_name,
        CASE
            WHEN contains(lower(COALESCE(service_name, 'Serviço não informado')), 'ec2') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'compute') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'vm') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'virtual machine') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'eks') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'lambda') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'fargate') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'oke') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'instance') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'containers')
                THEN 'compute'
            WHEN contains(lower(COALESCE(service_name, 'Serviço não informado')), 's3') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'storage') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'ebs') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'efs') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'fsx') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'glacier') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'bucket') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'object') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'blob') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'volume') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'backup')
                THEN 'storage'
            WHEN contains(lower(COALESCE(service_name, 'Serviço não informado')), 'transfer') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'bandwidth') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'network') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'direct connect') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'cloudfront') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'cdn') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'route 53') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'vpc') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'nat') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'gateway')
                THEN 'network'
            WHEN contains(lower(COALESCE(service_name, 'Serviço não informado')), 'rds') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'database') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'sql') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'dynamodb') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'aurora') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'redis') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'elasticache') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'managed') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'api gateway') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'kubernetes') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'queue')
                THEN 'managed'
            WHEN contains(lower(COALESCE(service_name, 'Serviço não informado')), 'data') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'analytics') OR contains(lower(COALESCE(service_name, 'Serviço não informado')), 'insight')
                THEN 'managed'
            WHEN contains(lower(COALESCE(service_name, 'Serviço não informado')), 'log')
                THEN 'storage'
            ELSE 'other'
        END AS service_category,
        CAST(COALESCE(cost_amount, 0) AS DECIMAL(28, 10)) AS cost_amount,
        COALESCE(currency, 'USD') AS currency,
        region,
        tags
    FROM cost_lines
)
