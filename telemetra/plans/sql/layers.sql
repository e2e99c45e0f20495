-- Bronze, silver and gold of the message table, stated in DuckDB SQL.
-- A text field takes a JSON string as is and any other JSON value as its JSON
-- text; latency must be a JSON integer in 32-bit range; value any JSON number.
-- A payload that is not a JSON object gives a row of NULL fields.
WITH decoded AS (
    SELECT m."partition" AS msg_partition, m."offset" AS msg_offset, m."timestamp" AS msg_timestamp,
           m.topic AS msg_topic, m."key" AS raw_key, m."value" AS raw_value,
           TRY(decode(m."value")) AS txt
    FROM event_messages m
),
objects AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM decoded
),
fields AS (
    SELECT *,
        CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id')
             WHEN json_type(j, '$.event_id') <> 'NULL' THEN json_extract(j, '$.event_id')::VARCHAR END AS event_id,
        CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type')
             WHEN json_type(j, '$.event_type') <> 'NULL' THEN json_extract(j, '$.event_type')::VARCHAR END AS event_type,
        CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id')
             WHEN json_type(j, '$.user_id') <> 'NULL' THEN json_extract(j, '$.user_id')::VARCHAR END AS user_id,
        CASE WHEN json_type(j, '$.session_id') = 'VARCHAR' THEN json_extract_string(j, '$.session_id')
             WHEN json_type(j, '$.session_id') <> 'NULL' THEN json_extract(j, '$.session_id')::VARCHAR END AS session_id,
        CASE WHEN json_type(j, '$.event_ts') = 'VARCHAR' THEN json_extract_string(j, '$.event_ts')
             WHEN json_type(j, '$.event_ts') <> 'NULL' THEN json_extract(j, '$.event_ts')::VARCHAR END AS event_ts,
        CASE WHEN json_type(j, '$.ingest_ts') = 'VARCHAR' THEN json_extract_string(j, '$.ingest_ts')
             WHEN json_type(j, '$.ingest_ts') <> 'NULL' THEN json_extract(j, '$.ingest_ts')::VARCHAR END AS ingest_ts,
        CASE WHEN json_type(j, '$.product') = 'OBJECT' THEN
            CASE WHEN json_type(j, '$.product.feature') = 'VARCHAR' THEN json_extract_string(j, '$.product.feature')
                 WHEN json_type(j, '$.product.feature') <> 'NULL' THEN json_extract(j, '$.product.feature')::VARCHAR END
        END AS feature,
        CASE WHEN json_type(j, '$.product') = 'OBJECT' THEN
            CASE WHEN json_type(j, '$.product.action') = 'VARCHAR' THEN json_extract_string(j, '$.product.action')
                 WHEN json_type(j, '$.product.action') <> 'NULL' THEN json_extract(j, '$.product.action')::VARCHAR END
        END AS action,
        CASE WHEN json_type(j, '$.device') = 'OBJECT' THEN
            CASE WHEN json_type(j, '$.device.os') = 'VARCHAR' THEN json_extract_string(j, '$.device.os')
                 WHEN json_type(j, '$.device.os') <> 'NULL' THEN json_extract(j, '$.device.os')::VARCHAR END
        END AS os,
        CASE WHEN json_type(j, '$.device') = 'OBJECT' THEN
            CASE WHEN json_type(j, '$.device.app_version') = 'VARCHAR' THEN json_extract_string(j, '$.device.app_version')
                 WHEN json_type(j, '$.device.app_version') <> 'NULL' THEN json_extract(j, '$.device.app_version')::VARCHAR END
        END AS app_version,
        CASE WHEN json_type(j, '$.geo') = 'OBJECT' THEN
            CASE WHEN json_type(j, '$.geo.country') = 'VARCHAR' THEN json_extract_string(j, '$.geo.country')
                 WHEN json_type(j, '$.geo.country') <> 'NULL' THEN json_extract(j, '$.geo.country')::VARCHAR END
        END AS country,
        CASE WHEN json_type(j, '$.geo') = 'OBJECT' THEN
            CASE WHEN json_type(j, '$.geo.region') = 'VARCHAR' THEN json_extract_string(j, '$.geo.region')
                 WHEN json_type(j, '$.geo.region') <> 'NULL' THEN json_extract(j, '$.geo.region')::VARCHAR END
        END AS region,
        CASE WHEN json_type(j, '$.metrics') = 'OBJECT' AND json_type(j, '$.metrics.latency_ms') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
             THEN TRY_CAST(json_extract_string(j, '$.metrics.latency_ms') AS INTEGER) END AS latency_ms,
        CASE WHEN json_type(j, '$.metrics') = 'OBJECT' AND json_type(j, '$.metrics.value') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
             THEN TRY_CAST(json_extract_string(j, '$.metrics.value') AS DOUBLE) END AS "value",
        json_type(j, '$.metrics') = 'OBJECT' AS has_metrics
    FROM objects
),
bronze AS (
    SELECT *,
        TRY_CAST(CASE WHEN regexp_matches(event_ts, '(Z|z|[+-][0-9]{2}:[0-9]{2})$') THEN event_ts ELSE event_ts || 'Z' END
                 AS TIMESTAMPTZ) AS event_time
    FROM fields
),
valid AS (
    SELECT * FROM bronze
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND latency_ms IS NOT NULL AND latency_ms >= 0
),
silver AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_timestamp, msg_partition, msg_offset) AS arrival
        FROM valid
    ) WHERE arrival = 1
),
gold_ranked AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, feature, region, latency_ms,
           count(*) OVER g AS n, row_number() OVER (g ORDER BY latency_ms) AS pos
    FROM silver
    WINDOW g AS (PARTITION BY time_bucket(INTERVAL 1 MINUTE, event_time), feature, region)
),
gold AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, feature, region,
           count(*) AS events_count, avg(latency_ms) AS avg_latency_ms,
           max(CASE WHEN pos = ceil(0.95 * n) THEN latency_ms END) AS p95_latency_ms
    FROM gold_ranked
    GROUP BY window_start, feature, region
),
stats AS (
    SELECT feature, region, avg(events_count) AS mean_events, stddev_samp(events_count) AS std_events,
           avg(p95_latency_ms) AS mean_latency, stddev_samp(p95_latency_ms) AS std_latency
    FROM gold WHERE feature IS NOT NULL AND region IS NOT NULL
    GROUP BY feature, region
),
scored AS (
    SELECT g.feature, g.region, g.window_start, g.window_end, g.events_count, g.avg_latency_ms, g.p95_latency_ms,
           s.mean_events, s.std_events, s.mean_latency, s.std_latency,
           abs(g.events_count - s.mean_events) / nullif(s.std_events, 0) AS event_count_zscore,
           abs(g.p95_latency_ms - s.mean_latency) / nullif(s.std_latency, 0) AS latency_zscore,
           (abs(g.events_count - s.mean_events) / nullif(s.std_events, 0) > 3)
             OR (abs(g.p95_latency_ms - s.mean_latency) / nullif(s.std_latency, 0) > 3) AS is_anomaly
    FROM gold g JOIN stats s ON g.feature = s.feature AND g.region = s.region
)
