SELECT event_id, event_type, user_id, session_id, event_ts, ingest_ts, feature, action, os, app_version,
       country, region, latency_ms, "value", event_time
FROM bronze
