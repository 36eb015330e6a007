-- Distinct senders per zone in the 1, 7 and 27 days up to each date.
WITH active AS (
    SELECT DISTINCT zone_id, date AS active_on, sender_id
    FROM zoned_events
    WHERE sender_id IS NOT NULL
)
SELECT
    zone_id,
    date,
    count(DISTINCT sender_id) FILTER (active_on = date) AS users_1d,
    count(DISTINCT sender_id) FILTER (active_on BETWEEN date - 6 AND date) AS users_7d,
    count(DISTINCT sender_id) FILTER (active_on BETWEEN date - 26 AND date) AS users_27d
FROM active
CROSS JOIN (
    SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS date
    FROM active
)
GROUP BY zone_id, date
