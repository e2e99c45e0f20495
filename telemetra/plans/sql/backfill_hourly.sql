, recomputed AS (
    SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS window_start,
           time_bucket(INTERVAL 1 HOUR, window_start) + INTERVAL 1 HOUR AS window_end,
           feature, region, sum(events_count)::BIGINT AS event_count,
           sum(avg_latency_ms * events_count) / sum(events_count) AS avg_latency_ms
    FROM gold
    WHERE window_start >= TIMESTAMPTZ '2026-03-02 09:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-02 12:00:00+00'
    GROUP BY ALL
)
SELECT window_start, window_end, feature, region, event_count, avg_latency_ms FROM hourly_metrics
WHERE NOT (window_start >= TIMESTAMPTZ '2026-03-02 09:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-02 12:00:00+00')
UNION ALL
SELECT * FROM recomputed
