SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS window_start,
       time_bucket(INTERVAL 1 HOUR, window_start) + INTERVAL 1 HOUR AS window_end,
       feature, region, count(*) AS event_count, avg(avg_latency_ms) AS avg_latency_ms
FROM gold
GROUP BY ALL
