, candidates AS (
    SELECT DISTINCT * FROM anomaly_log
    WHERE is_anomaly AND (event_count_zscore >= 3.5 OR latency_zscore >= 3.5)
)
SELECT c.*, TIMESTAMPTZ '2026-03-02 00:05:00+00' AS escalated_at, CAST(NULL AS TIMESTAMPTZ) AS replayed_at
FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM alert_log a
    WHERE a.escalated_at IS NOT NULL AND a.window_start = c.window_start AND a.feature = c.feature
      AND a.region = c.region
)
