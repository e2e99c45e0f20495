, slow AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour, region, feature, os, app_version,
           (latency_ms >= 2000)::INT AS slow
    FROM silver
),
total AS (SELECT avg(slow) AS p FROM slow),
combined AS (
    SELECT hour, region, feature, os, app_version, count(*) AS events, sum(slow)::BIGINT AS slow_events,
           grouping(region) + grouping(feature) + grouping(os) + grouping(app_version) AS unnamed
    FROM slow
    GROUP BY hour, CUBE (region, feature, os, app_version)
    HAVING (grouping(region) = 1 OR region IS NOT NULL) AND (grouping(feature) = 1 OR feature IS NOT NULL)
       AND (grouping(os) = 1 OR os IS NOT NULL) AND (grouping(app_version) = 1 OR app_version IS NOT NULL)
),
judged AS (
    SELECT *, (slow_events - events * p) / sqrt(events * p * (1 - p)) AS zscore
    FROM combined, total
    WHERE unnamed < 4 AND slow_events >= 5 AND p > 0 AND p < 1
)
SELECT hour, region, feature, os, app_version, events, slow_events, zscore
FROM judged WHERE zscore > 3
QUALIFY rank() OVER (PARTITION BY hour ORDER BY zscore DESC, unnamed DESC) = 1
