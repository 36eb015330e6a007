-- The subscription events that name a user and a channel and have a valid position.
SELECT *
FROM zoned_events
WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND channel_id IS NOT NULL
