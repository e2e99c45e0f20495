SELECT window_start, window_end, feature, region, events_count, avg_latency_ms, p95_latency_ms FROM gold
