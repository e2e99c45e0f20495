, latest AS (SELECT max(window_end) AS latest FROM gold)
SELECT 'gold' AS layer, latest,
       (epoch_us(TIMESTAMPTZ '2026-03-03 00:30:00+00') - epoch_us(latest)) / 60e6 AS age_minutes,
       CASE WHEN latest IS NULL THEN 'empty'
            WHEN (epoch_us(TIMESTAMPTZ '2026-03-03 00:30:00+00') - epoch_us(latest)) / 60e6 > 15 THEN 'stale'
            ELSE 'healthy' END AS status
FROM latest
