, reasons AS (
    SELECT *,
        CASE WHEN event_id IS NULL AND event_type IS NULL AND user_id IS NULL AND session_id IS NULL
                  AND event_ts IS NULL AND ingest_ts IS NULL AND feature IS NULL AND action IS NULL AND os IS NULL
                  AND app_version IS NULL AND country IS NULL AND region IS NULL AND latency_ms IS NULL
                  AND "value" IS NULL THEN 'unparseable'
             WHEN event_id IS NULL THEN 'missing_event_id'
             WHEN event_time IS NULL THEN 'bad_event_time'
             WHEN latency_ms IS NULL OR latency_ms < 0 THEN 'bad_latency' END AS reason
    FROM bronze
)
SELECT msg_partition AS "partition", msg_offset AS "offset", raw_key AS "key", raw_value AS "value", reason,
       msg_timestamp AS "timestamp"
FROM reasons WHERE reason IS NOT NULL
