SELECT msg_partition AS "partition", msg_offset AS "offset", event_id,
       CASE WHEN msg_offset % 25 = 0 AND msg_offset > 0 AND has_metrics
            THEN (2000 + (msg_offset * 7919) % 3001)::INTEGER ELSE latency_ms END AS latency_ms,
       coalesce(msg_offset % 25 = 0 AND msg_offset > 0 AND has_metrics, false) AS injected
FROM bronze
