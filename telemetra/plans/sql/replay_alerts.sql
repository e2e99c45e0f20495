, candidates AS (
    SELECT DISTINCT * FROM anomaly_log
    WHERE is_anomaly
      AND window_start BETWEEN TIMESTAMPTZ '2026-03-01 01:00:00+00' AND TIMESTAMPTZ '2026-03-01 05:00:00+00'
)
SELECT c.*, CAST(NULL AS TIMESTAMPTZ) AS escalated_at, TIMESTAMPTZ '2026-03-02 00:05:00+00' AS replayed_at
FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM alert_log a
    WHERE a.replayed_at IS NOT NULL AND a.window_start = c.window_start AND a.feature = c.feature
      AND a.region = c.region
)
