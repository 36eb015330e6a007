-- Every located event with its nearest city.
SELECT date, event_type, message_id, e.lat, e.lon, zone_id, city, distance_km
FROM zoned_events e
JOIN zones USING (zone_id)
