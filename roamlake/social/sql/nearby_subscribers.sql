-- Per channel, the pairs who subscribed under 1 km apart.
SELECT
    channel_id, user_left, user_right,
    count(*) AS matches,
    min(distance_km) AS closest_km,
    first(zone_id ORDER BY distance_km, zone_id) AS zone_id
FROM subscription_matches
GROUP BY channel_id, user_left, user_right
