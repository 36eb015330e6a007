-- One city per sender and minute: the closest to any position of that minute, to ten metres.
SELECT user_id, seen_at, closest.zone_id, closest.city, closest.distance_km, positions
FROM (
    SELECT
        user_id,
        seen_at,
        min({'distance_km': round(km_between(p, z), 2), 'zone_id': zone_id, 'city': city})
            AS closest,
        count(DISTINCT (p.lat, p.lon)) AS positions
    FROM message_positions p
    CROSS JOIN zones z
    GROUP BY user_id, seen_at
)
