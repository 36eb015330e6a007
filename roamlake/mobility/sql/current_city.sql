-- Each sender's latest minute, its city, and the wall time there.
SELECT user_id, seen_at, z.city AS act_city, wall_time(seen_at, tz) AS local_time
FROM user_minute_zone
JOIN zones z USING (zone_id)
QUALIFY seen_at = max(seen_at) OVER (PARTITION BY user_id)
