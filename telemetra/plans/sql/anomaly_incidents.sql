, windows AS (
    SELECT feature, region, window_start, max(window_end) AS window_end,
           max(greatest(event_count_zscore, latency_zscore)) AS top_zscore
    FROM anomaly_log WHERE is_anomaly GROUP BY feature, region, window_start
),
gaps AS (
    SELECT *, coalesce(window_start - lag(window_start) OVER g > INTERVAL 10 MINUTE, true)::INT AS opens
    FROM windows WINDOW g AS (PARTITION BY feature, region ORDER BY window_start)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY feature, region ORDER BY window_start) AS incident FROM gaps
)
SELECT n.feature, n.region, min(n.window_start) AS incident_start, max(n.window_end) AS incident_end,
       count(DISTINCT n.window_start) AS flagged_windows, max(n.top_zscore) AS top_zscore,
       min(a.escalated_at) AS first_escalated_at
FROM numbered n
LEFT JOIN alert_log a ON a.feature = n.feature AND a.region = n.region AND a.window_start = n.window_start
GROUP BY n.feature, n.region, n.incident
