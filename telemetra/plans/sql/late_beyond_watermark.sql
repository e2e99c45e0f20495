, seen AS (
    SELECT msg_partition, msg_offset, event_id, event_time,
           max(event_time) OVER (ORDER BY msg_timestamp, msg_partition, msg_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM valid
)
SELECT msg_partition AS "partition", msg_offset AS "offset", event_id, event_time, seen,
       (epoch_us(seen) - epoch_us(event_time)) / 1e6 AS behind_seconds
FROM seen
WHERE (epoch_us(seen) - epoch_us(event_time)) / 1e6 >= 600
