, active AS (
    SELECT DISTINCT 'region' AS dimension, region AS value, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute
    FROM silver WHERE region IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'feature', feature, time_bucket(INTERVAL 1 MINUTE, event_time) FROM silver WHERE feature IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'os', os, time_bucket(INTERVAL 1 MINUTE, event_time) FROM silver WHERE os IS NOT NULL
),
silences AS (
    SELECT dimension, value, minute + INTERVAL 1 MINUTE AS outage_start,
           lead(minute) OVER (PARTITION BY dimension, value ORDER BY minute) AS following
    FROM active
),
measured AS (
    SELECT *, coalesce(following, (SELECT time_bucket(INTERVAL 1 MINUTE, max(event_time)) + INTERVAL 1 MINUTE FROM silver)) AS outage_end
    FROM silences
)
SELECT dimension, value, outage_start, outage_end,
       ((epoch_us(outage_end) - epoch_us(outage_start)) // 60000000)::BIGINT AS minutes, following IS NULL AS ongoing
FROM measured WHERE outage_end - outage_start > INTERVAL 15 MINUTE
