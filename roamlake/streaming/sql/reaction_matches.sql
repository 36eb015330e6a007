-- Each reaction with each message of its id that it follows by 0 to 24 hours.
SELECT
    message_id,
    m.sender_id,
    m.event_time AS sent_at,
    r.event_time AS reacted_at,
    CASE WHEN m.located AND r.located THEN km_between(m, r) END AS distance_km
FROM plausible_events m
JOIN plausible_events r USING (message_id)
WHERE m.event_type = 'message'
    AND r.event_type = 'reaction'
    AND r.event_time BETWEEN m.event_time AND m.event_time + INTERVAL 24 HOURS
