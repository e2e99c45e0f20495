SELECT b.msg_partition AS "partition", b.msg_offset AS "offset", b.event_id, b.event_type, b.user_id,
       b.session_id, b.event_ts, b.ingest_ts, b.feature, b.action, b.os, b.app_version, b.country, b.region,
       b.latency_ms, b."value", b.event_time
FROM bronze b
LEFT JOIN ingest_offsets o ON o.topic = b.msg_topic AND o."partition" = b.msg_partition
WHERE o.next_offset IS NULL OR b.msg_offset >= o.next_offset
