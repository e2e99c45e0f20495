SELECT DISTINCT batch_id, window_start, window_end, feature, region,
       greatest(event_count_zscore, latency_zscore) AS top_zscore,
       CASE WHEN greatest(event_count_zscore, latency_zscore) >= 3.5 THEN 'critical' ELSE 'warning' END AS severity
FROM anomaly_log
WHERE is_anomaly
