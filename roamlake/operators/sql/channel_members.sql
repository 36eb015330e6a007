-- Who subscribed to which channel, from anywhere.
SELECT DISTINCT subscriber, channel_id
FROM typed_events
WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND channel_id IS NOT NULL
