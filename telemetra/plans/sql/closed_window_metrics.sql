SELECT window_start, window_end, feature, region, events_count, avg_latency_ms, p95_latency_ms
FROM gold
WHERE window_end <= (SELECT max(event_time) FROM silver) - INTERVAL 10 MINUTE
