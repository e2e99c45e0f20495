, committed AS (
    SELECT m."partition", m."offset", coalesce(o.next_offset, 0) AS committed_offset
    FROM event_messages m
    LEFT JOIN ingest_offsets o ON o.topic = m.topic AND o."partition" = m."partition"
    WHERE m.topic = 'telemetry.events.v1'
)
SELECT "partition", max("offset") + 1 AS end_offset, max(committed_offset) AS committed_offset,
       count(*) FILTER (WHERE "offset" >= committed_offset) AS lag
FROM committed GROUP BY "partition"
