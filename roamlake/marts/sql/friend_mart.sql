-- The recommended pairs, with their zone and the left user's last message time there.
SELECT
    user_left,
    user_right,
    DATE '2022-06-01' AS processed_dttm,
    zone_id,
    strftime(wall_time(last_message_at, tz), '%H:%M:%S') AS local_time
FROM (
    SELECT user_left, user_right, first(zone_id ORDER BY distance_km, zone_id) AS zone_id
    FROM subscription_matches
    ANTI JOIN subscriber_contacts USING (user_left, user_right)
    GROUP BY user_left, user_right
)
JOIN zones USING (zone_id)
LEFT JOIN last_message_time ON user_id::VARCHAR = user_left
