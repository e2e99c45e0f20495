, latest AS (
    SELECT 'bronze' AS layer, (SELECT max(event_time) FROM bronze) AS latest
    UNION ALL SELECT 'silver', (SELECT max(event_time) FROM silver)
    UNION ALL SELECT 'gold', (SELECT max(window_end) FROM gold)
)
SELECT layer, latest,
       (epoch_us(TIMESTAMPTZ '2026-03-03 00:20:00+00') - epoch_us(latest)) / 60e6 AS age_minutes,
       CASE WHEN latest IS NULL THEN 'empty'
            WHEN (epoch_us(TIMESTAMPTZ '2026-03-03 00:20:00+00') - epoch_us(latest)) / 60e6 > 15 THEN 'stale'
            ELSE 'healthy' END AS status
FROM latest
