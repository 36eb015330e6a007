-- The latest readable datetime among each sender's messages.
SELECT sender_id AS user_id, max(readable_time(event.datetime)) AS last_message_at
FROM typed_events
WHERE event_type = 'message' AND sender_id IS NOT NULL
GROUP BY sender_id
HAVING last_message_at IS NOT NULL
