SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       feature, region, count(*) AS event_count, avg(latency_ms) AS avg_latency_ms
FROM silver
GROUP BY ALL
