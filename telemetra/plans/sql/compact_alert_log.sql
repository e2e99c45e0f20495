, kinds AS (
    SELECT DISTINCT *, CASE WHEN escalated_at IS NOT NULL THEN 'escalated' ELSE 'replayed' END AS kind
    FROM alert_log
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY window_start, feature, region, kind
        ORDER BY CASE WHEN kind = 'escalated' THEN escalated_at ELSE replayed_at END ASC NULLS LAST, batch_id
    ) AS pick
    FROM kinds
)
SELECT feature, region, window_start, window_end, events_count, avg_latency_ms, p95_latency_ms, mean_events,
       std_events, mean_latency, std_latency, event_count_zscore, latency_zscore, is_anomaly, batch_id,
       escalated_at, replayed_at, kind
FROM ranked WHERE pick = 1
