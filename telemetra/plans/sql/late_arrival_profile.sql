SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour, count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(msg_timestamp) - epoch_us(event_time)) / 1e6 > 600) AS late_events,
       max((epoch_us(msg_timestamp) - epoch_us(event_time)) / 1e6) AS max_lateness_s
FROM silver
GROUP BY 1
