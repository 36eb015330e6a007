-- Every event with a valid position, with its nearest city and the distance to it.
SELECT e.*, nearest.zone_id, nearest.distance_km
FROM typed_events e
JOIN (
    SELECT p.lat, p.lon, min({'distance_km': km_between(p, z), 'zone_id': z.zone_id}) AS nearest
    FROM (SELECT DISTINCT lat, lon FROM typed_events WHERE located) p
    CROSS JOIN zones z
    GROUP BY p.lat, p.lon
) USING (lat, lon)
