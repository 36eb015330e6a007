-- Co-subscribers whose last positions are under 1 km apart and who have not been in touch.
WITH placed AS (
    SELECT * FROM last_positions JOIN channel_members ON subscriber = user_id::VARCHAR
)
SELECT
    a.user_id AS user_left,
    b.user_id AS user_right,
    count(*) AS shared_channels,
    min(km_between(a, b)) AS distance_km,
    min(z.zone_id) AS zone_id
FROM placed a
JOIN placed b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
JOIN (SELECT DISTINCT lat, lon, zone_id FROM zoned_events) z ON z.lat = a.lat AND z.lon = a.lon
ANTI JOIN contact_pairs c ON c.user_id = a.user_id AND c.contact_id = b.user_id
WHERE km_between(a, b) < 1
GROUP BY user_left, user_right
