-- Each sender's first located event.
SELECT sender_id AS user_id, date AS registered_on, month, week, event_time, zone_id
FROM zoned_events
WHERE sender_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sender_id ORDER BY date, event_time, zone_id) = 1
