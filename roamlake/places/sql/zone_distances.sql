-- Every located event with each city under 100 km away.
SELECT date, event_type, message_id, e.lat, e.lon, zone_id, km_between(e, z) AS distance_km
FROM (SELECT * FROM typed_events WHERE located) e
CROSS JOIN zones z
WHERE distance_km < 100
