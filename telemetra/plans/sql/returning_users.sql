, active AS (
    SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
first_days AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id),
cohorts AS (SELECT cohort_day, count(*) AS cohort_users FROM first_days GROUP BY cohort_day)
SELECT cohort_day, date_diff('day', cohort_day, day)::INT AS days_after, count(*) AS users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM active JOIN first_days USING (user_id) JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, day
