, viewed AS (
    SELECT session_id, min(event_time) AS t FROM silver
    WHERE session_id IS NOT NULL AND event_type = 'page_view' GROUP BY session_id
),
checked_out AS (
    SELECT v.session_id, min(s.event_time) AS t FROM viewed v
    JOIN silver s ON s.session_id = v.session_id AND s.event_type = 'checkout' AND s.event_time >= v.t
    GROUP BY v.session_id
),
paid AS (
    SELECT c.session_id, min(s.event_time) AS t FROM checked_out c
    JOIN silver s ON s.session_id = c.session_id AND s.event_type = 'payment' AND s.event_time >= c.t
    GROUP BY c.session_id
)
SELECT time_bucket(INTERVAL 1 HOUR, v.t) AS hour, count(*) AS viewed, count(c.t) AS checked_out, count(p.t) AS paid,
       count(p.t) / count(*) AS conversion
FROM viewed v LEFT JOIN checked_out c USING (session_id) LEFT JOIN paid p USING (session_id)
GROUP BY 1
