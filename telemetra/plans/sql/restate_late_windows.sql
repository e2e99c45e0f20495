, placed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute,
           max(event_time) OVER (ORDER BY msg_timestamp, msg_partition, msg_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM silver
),
late AS (
    SELECT minute, feature, region, count(*) AS late_events FROM placed
    WHERE minute + INTERVAL 1 MINUTE <= seen - INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT g.window_start, g.window_end, g.feature, g.region, g.events_count, g.avg_latency_ms, g.p95_latency_ms, l.late_events
FROM gold g JOIN late l ON g.window_start = l.minute
 AND g.feature IS NOT DISTINCT FROM l.feature AND g.region IS NOT DISTINCT FROM l.region
