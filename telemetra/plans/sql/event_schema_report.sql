, declared(field, parent, kind) AS (
    VALUES ('event_id', NULL, 'text'), ('event_type', NULL, 'text'), ('user_id', NULL, 'text'), ('session_id', NULL, 'text'),
           ('event_ts', NULL, 'text'), ('ingest_ts', NULL, 'text'), ('product.feature', 'product', 'text'),
           ('product.action', 'product', 'text'), ('device.os', 'device', 'text'), ('device.app_version', 'device', 'text'),
           ('geo.country', 'geo', 'text'), ('geo.region', 'geo', 'text'), ('metrics.latency_ms', 'metrics', 'int'),
           ('metrics.value', 'metrics', 'number')
),
typed AS (
    SELECT d.field, d.kind, d.parent, json_type(o.j, '$.' || d.parent) AS outer_type, json_type(o.j, '$.' || d.field) AS type,
           json_extract_string(o.j, '$.' || d.field) AS content
    FROM objects o CROSS JOIN declared d WHERE o.j IS NOT NULL
),
outcomes AS (
    SELECT field, CASE
        WHEN parent IS NOT NULL AND outer_type IS NULL THEN 'missing'
        WHEN outer_type = 'NULL' THEN 'null'
        WHEN outer_type <> 'OBJECT' THEN 'mistyped'
        WHEN type IS NULL THEN 'missing'
        WHEN type = 'NULL' THEN 'null'
        WHEN kind = 'text' AND type = 'VARCHAR' THEN 'ok'
        WHEN kind = 'int' AND type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(content AS INTEGER) IS NOT NULL THEN 'ok'
        WHEN kind = 'number' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'ok'
        ELSE 'mistyped' END AS outcome
    FROM typed
    UNION ALL
    SELECT key, 'undeclared' FROM (SELECT unnest(json_keys(j)) AS key FROM objects WHERE j IS NOT NULL)
    WHERE key NOT IN ('event_id', 'event_type', 'user_id', 'session_id', 'event_ts', 'ingest_ts', 'product', 'device', 'geo', 'metrics')
)
SELECT field, outcome, count(*) AS messages FROM outcomes GROUP BY field, outcome
