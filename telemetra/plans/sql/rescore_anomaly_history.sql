, logged AS (
    SELECT DISTINCT batch_id, window_start, window_end, feature, region, events_count, avg_latency_ms, p95_latency_ms
    FROM anomaly_log WHERE feature IS NOT NULL AND region IS NOT NULL
),
day_stats AS (
    SELECT feature, region, avg(events_count) AS mean_events, stddev_samp(events_count) AS std_events,
           avg(p95_latency_ms) AS mean_latency, stddev_samp(p95_latency_ms) AS std_latency
    FROM logged GROUP BY feature, region
)
SELECT l.feature, l.region, l.window_start, l.window_end, l.events_count, l.avg_latency_ms, l.p95_latency_ms,
       s.mean_events, s.std_events, s.mean_latency, s.std_latency,
       abs(l.events_count - s.mean_events) / nullif(s.std_events, 0) AS event_count_zscore,
       abs(l.p95_latency_ms - s.mean_latency) / nullif(s.std_latency, 0) AS latency_zscore,
       (abs(l.events_count - s.mean_events) / nullif(s.std_events, 0) > 3)
         OR (abs(l.p95_latency_ms - s.mean_latency) / nullif(s.std_latency, 0) > 3) AS is_anomaly,
       l.batch_id
FROM logged l JOIN day_stats s ON l.feature = s.feature AND l.region = s.region
