-- The share of each zone's weekly registrations that is active in each later week.
SELECT
    zone_id,
    r.week AS cohort_week,
    ((active_week - r.week) // 7)::INTEGER AS weeks_later,
    cohort_size,
    count(*) AS active_users,
    count(*) / cohort_size AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY zone_id, week) AS cohort_size FROM user_registrations) r
JOIN (SELECT DISTINCT sender_id AS user_id, week AS active_week FROM zoned_events) USING (user_id)
GROUP BY zone_id, r.week, active_week, cohort_size
