, outcomes AS (
    SELECT b.msg_timestamp,
        CASE WHEN b.event_id IS NULL AND b.event_type IS NULL AND b.user_id IS NULL AND b.session_id IS NULL
                  AND b.event_ts IS NULL AND b.ingest_ts IS NULL AND b.feature IS NULL AND b.action IS NULL
                  AND b.os IS NULL AND b.app_version IS NULL AND b.country IS NULL AND b.region IS NULL
                  AND b.latency_ms IS NULL AND b."value" IS NULL THEN 'unparseable'
             WHEN b.event_id IS NULL THEN 'missing_event_id'
             WHEN b.event_time IS NULL THEN 'bad_event_time'
             WHEN b.latency_ms IS NULL OR b.latency_ms < 0 THEN 'bad_latency'
             WHEN s.msg_offset IS NOT NULL THEN 'accepted'
             ELSE 'duplicate' END AS outcome
    FROM bronze b
    LEFT JOIN silver s ON s.msg_partition = b.msg_partition AND s.msg_offset = b.msg_offset
)
SELECT time_bucket(INTERVAL 1 HOUR, msg_timestamp) AS hour, outcome, count(*) AS messages
FROM outcomes GROUP BY ALL
