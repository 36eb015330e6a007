-- The messages that name a sender and a recipient.
SELECT sender_id, recipient_id, date, located
FROM typed_events
WHERE event_type = 'message' AND sender_id IS NOT NULL AND recipient_id IS NOT NULL
