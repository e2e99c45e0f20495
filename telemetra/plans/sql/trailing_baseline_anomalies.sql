, history AS (
    SELECT g.feature, g.region, g.window_start,
           avg(h.events_count) AS mean_events, stddev_samp(h.events_count) AS std_events,
           avg(h.p95_latency_ms) AS mean_latency, stddev_samp(h.p95_latency_ms) AS std_latency
    FROM gold g
    LEFT JOIN gold h ON h.feature = g.feature AND h.region = g.region
         AND h.window_start >= g.window_start - INTERVAL 60 MINUTE AND h.window_start < g.window_start
    WHERE g.feature IS NOT NULL AND g.region IS NOT NULL
    GROUP BY g.feature, g.region, g.window_start
)
SELECT g.feature, g.region, g.window_start, g.window_end, g.events_count, g.avg_latency_ms, g.p95_latency_ms,
       s.mean_events, s.std_events, s.mean_latency, s.std_latency,
       abs(g.events_count - s.mean_events) / nullif(s.std_events, 0) AS event_count_zscore,
       abs(g.p95_latency_ms - s.mean_latency) / nullif(s.std_latency, 0) AS latency_zscore,
       (abs(g.events_count - s.mean_events) / nullif(s.std_events, 0) > 3)
         OR (abs(g.p95_latency_ms - s.mean_latency) / nullif(s.std_latency, 0) > 3) AS is_anomaly
FROM gold g JOIN history s ON g.feature = s.feature AND g.region = s.region AND g.window_start = s.window_start
