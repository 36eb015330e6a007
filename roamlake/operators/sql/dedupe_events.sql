-- The best delivery of each payload, and the number of its deliveries.
SELECT
    message_id, sender_id, subscriber, channel_id, time_text, date, event_type, lat, lon,
    count(*) OVER (PARTITION BY event) AS deliveries
FROM typed_events
WHERE event IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event ORDER BY located DESC, date, lat, lon, event_type) = 1
