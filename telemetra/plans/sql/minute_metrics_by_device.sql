, device_ranked AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, os, country, latency_ms,
           count(*) OVER d AS n, row_number() OVER (d ORDER BY latency_ms) AS pos
    FROM silver
    WINDOW d AS (PARTITION BY time_bucket(INTERVAL 1 MINUTE, event_time), os, country)
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, os, country, count(*) AS events_count,
       avg(latency_ms) AS avg_latency_ms, max(CASE WHEN pos = ceil(0.95 * n) THEN latency_ms END) AS p95_latency_ms
FROM device_ranked
GROUP BY window_start, os, country
