-- The friend mart's first version: a row per match, located contacts only, times in UTC.
WITH kept AS (
    SELECT *
    FROM zoned_events
    QUALIFY row_number() OVER (
        PARTITION BY event ORDER BY distance_km, zone_id, lat, lon, event_type
    ) = 1
),
subscribed AS (
    SELECT DISTINCT subscriber, channel_id, lat, lon, zone_id
    FROM kept
    WHERE event_type = 'subscription'
),
wrote AS (
    SELECT sender_id::VARCHAR AS one, recipient_id::VARCHAR AS other
    FROM kept
    WHERE event_type = 'message'
)
SELECT
    a.subscriber AS user_left,
    b.subscriber AS user_right,
    DATE '2022-06-01' AS processed_dttm,
    a.zone_id,
    strftime(last_message_at, '%H:%M:%S') AS local_time
FROM subscribed a
JOIN subscribed b ON a.channel_id = b.channel_id AND a.subscriber < b.subscriber
ANTI JOIN wrote there ON there.one = a.subscriber AND there.other = b.subscriber
ANTI JOIN wrote back ON back.one = b.subscriber AND back.other = a.subscriber
LEFT JOIN last_message_time ON user_id::VARCHAR = a.subscriber
WHERE km_between(a, b) < 1
