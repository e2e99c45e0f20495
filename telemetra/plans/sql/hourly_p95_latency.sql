, hour_ranked AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, feature, region, latency_ms,
           count(*) OVER h AS n, row_number() OVER (h ORDER BY latency_ms) AS pos
    FROM silver
    WINDOW h AS (PARTITION BY time_bucket(INTERVAL 1 HOUR, event_time), feature, region)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, feature, region, count(*) AS events_count,
       max(CASE WHEN pos = ceil(0.95 * n) THEN latency_ms END) AS p95_latency_ms
FROM hour_ranked
GROUP BY window_start, feature, region
