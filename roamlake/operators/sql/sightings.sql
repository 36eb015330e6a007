-- The distinct times and valid positions at which each sender wrote.
SELECT DISTINCT sender_id AS user_id, event_time, lat, lon
FROM typed_events
WHERE located AND sender_id IS NOT NULL AND event_time IS NOT NULL
