-- Each minute of a sender's track with the minute before it.
SELECT
    user_id, seen_at, zone_id,
    lag(zone_id) OVER history AS from_zone,
    lag(seen_at) OVER history AS seen_before,
    max(seen_at) OVER (PARTITION BY user_id) AS last_seen
FROM user_minute_zone
WINDOW history AS (PARTITION BY user_id ORDER BY seen_at)
