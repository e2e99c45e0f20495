, left_valid AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_timestamp, msg_partition, msg_offset) AS place
    FROM valid WHERE coalesce(user_id NOT IN ('user_777', 'user_1000003'), true)
),
ranked AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, feature, region, latency_ms,
           count(*) OVER g AS n, row_number() OVER (g ORDER BY latency_ms) AS pos
    FROM left_valid WHERE place = 1
    WINDOW g AS (PARTITION BY time_bucket(INTERVAL 1 MINUTE, event_time), feature, region)
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, feature, region, count(*) AS events_count,
       avg(latency_ms) AS avg_latency_ms, max(CASE WHEN pos = ceil(0.95 * n) THEN latency_ms END) AS p95_latency_ms
FROM ranked GROUP BY window_start, feature, region
