-- One flat row per event, as read from the lake.
SELECT
    date, month, week, nullif(event_type, '') AS event_type, event_time,
    message_id, sender_id, recipient_id, subscriber, channel_id,
    CASE WHEN located THEN lat END AS lat,
    CASE WHEN located THEN lon END AS lon
FROM typed_events
