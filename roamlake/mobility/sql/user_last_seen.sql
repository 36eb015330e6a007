-- Every sender with what is known of their last position and last message.
SELECT user_id, seen_at, lat, lon, zone_id, last_message_at
FROM (SELECT DISTINCT sender_id AS user_id FROM typed_events WHERE sender_id IS NOT NULL)
LEFT JOIN last_positions USING (user_id)
LEFT JOIN (SELECT DISTINCT lat, lon, zone_id FROM zoned_events) USING (lat, lon)
LEFT JOIN last_message_time USING (user_id)
