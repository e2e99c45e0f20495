, gaps AS (
    SELECT user_id, event_id, event_time, feature,
           coalesce(event_time > lag(event_time) OVER u + INTERVAL 30 MINUTE, true)::INT AS opens
    FROM silver WHERE user_id IS NOT NULL
    WINDOW u AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
visited AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS visit FROM gaps
),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, visit FROM visited)),
steps AS (
    SELECT user_id, visit, feature, row_number() OVER (PARTITION BY user_id, visit ORDER BY event_time, event_id) AS place
    FROM (SELECT *, lag(feature) OVER (PARTITION BY user_id, visit ORDER BY event_time, event_id) AS before
          FROM visited WHERE feature IS NOT NULL)
    WHERE before IS DISTINCT FROM feature
)
SELECT path, visits, visits / n AS share
FROM (
    -- Each row is a visit that follows a path, with the earliest place where it has done so.
    WITH RECURSIVE followed AS (
        SELECT [feature] AS path, user_id, visit, min(place) AS place, count(*) OVER (PARTITION BY feature) AS visits
        FROM steps GROUP BY user_id, visit, feature
        UNION ALL
        SELECT path, user_id, visit, place, count(*) OVER (PARTITION BY path) AS visits
        FROM (
            SELECT list_append(f.path, s.feature) AS path, f.user_id, f.visit, min(s.place) AS place
            FROM followed f JOIN steps s ON s.user_id = f.user_id AND s.visit = f.visit AND s.place > f.place
            WHERE 100 * f.visits >= (SELECT n FROM total)
            GROUP BY f.path, s.feature, f.user_id, f.visit
        )
    )
    SELECT path, count(*) AS visits FROM followed WHERE len(path) > 1 GROUP BY path
), total
WHERE 100 * visits >= n
