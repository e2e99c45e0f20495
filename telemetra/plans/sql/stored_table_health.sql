, newest AS (
    SELECT 'event_messages' AS table_name, max("timestamp")::TIMESTAMPTZ AS latest FROM event_messages
    UNION ALL SELECT 'anomaly_log', max(window_end)::TIMESTAMPTZ FROM anomaly_log
    UNION ALL SELECT 'alert_log', max(greatest(escalated_at, replayed_at))::TIMESTAMPTZ FROM alert_log
    UNION ALL SELECT 'hourly_metrics', max(window_end)::TIMESTAMPTZ FROM hourly_metrics
),
aged AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2026-03-02 14:10:00+00') - epoch_us(latest)) / 6e7 AS age_minutes FROM newest
)
SELECT table_name, latest, age_minutes,
       CASE WHEN latest IS NULL THEN 'empty' WHEN age_minutes > 15 THEN 'stale' ELSE 'healthy' END AS status
FROM aged
