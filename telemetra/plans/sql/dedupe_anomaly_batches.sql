SELECT DISTINCT feature, region, window_start, window_end, events_count, avg_latency_ms, p95_latency_ms,
       mean_events, std_events, mean_latency, std_latency, event_count_zscore, latency_zscore, is_anomaly, batch_id
FROM anomaly_log
