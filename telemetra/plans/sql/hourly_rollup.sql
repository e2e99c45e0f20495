SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS window_start,
       time_bucket(INTERVAL 1 HOUR, window_start) + INTERVAL 1 HOUR AS window_end,
       feature, region, sum(events_count)::BIGINT AS event_count,
       sum(avg_latency_ms * events_count) / sum(events_count) AS avg_latency_ms
FROM gold
GROUP BY ALL
