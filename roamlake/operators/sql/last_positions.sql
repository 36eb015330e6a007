-- Each sender's latest sighting.
SELECT user_id, event_time AS seen_at, lat, lon
FROM sightings
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, lat, lon) = 1
