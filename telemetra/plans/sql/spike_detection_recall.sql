, spiked_bronze AS (
    SELECT * REPLACE (
        CASE WHEN msg_offset % 25 = 0 AND msg_offset > 0 AND has_metrics
             THEN (2000 + (msg_offset * 7919) % 3001)::INTEGER ELSE latency_ms END AS latency_ms),
        coalesce(msg_offset % 25 = 0 AND msg_offset > 0 AND has_metrics, false) AS injected
    FROM bronze
),
spiked_silver AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_timestamp, msg_partition, msg_offset) AS arrival
        FROM spiked_bronze
        WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND latency_ms IS NOT NULL AND latency_ms >= 0
    ) WHERE arrival = 1
),
spiked_ranked AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, feature, region, latency_ms, injected,
           count(*) OVER g AS n, row_number() OVER (g ORDER BY latency_ms) AS pos
    FROM spiked_silver
    WINDOW g AS (PARTITION BY time_bucket(INTERVAL 1 MINUTE, event_time), feature, region)
),
spiked_gold AS (
    SELECT window_start, feature, region, count(*) AS events_count, bool_or(injected) AS spiked,
           max(CASE WHEN pos = ceil(0.95 * n) THEN latency_ms END) AS p95_latency_ms
    FROM spiked_ranked WHERE feature IS NOT NULL AND region IS NOT NULL
    GROUP BY window_start, feature, region
),
spiked_stats AS (
    SELECT feature, region, avg(events_count) AS me, stddev_samp(events_count) AS se,
           avg(p95_latency_ms) AS ml, stddev_samp(p95_latency_ms) AS sl
    FROM spiked_gold GROUP BY feature, region
),
spiked_scored AS (
    SELECT g.spiked,
           (abs(g.events_count - s.me) / nullif(s.se, 0) > 3) OR (abs(g.p95_latency_ms - s.ml) / nullif(s.sl, 0) > 3)
             AS is_anomaly
    FROM spiked_gold g JOIN spiked_stats s ON g.feature = s.feature AND g.region = s.region
)
SELECT count(*) FILTER (WHERE spiked) AS spiked_groups,
       count(*) FILTER (WHERE spiked AND is_anomaly) AS caught,
       count(*) FILTER (WHERE spiked) - count(*) FILTER (WHERE spiked AND is_anomaly) AS missed,
       count(*) FILTER (WHERE NOT spiked AND is_anomaly) AS false_flags,
       count(*) FILTER (WHERE spiked AND is_anomaly)::DOUBLE / nullif(count(*) FILTER (WHERE spiked), 0) AS recall
FROM spiked_scored
