-- Each sender's events, cut wherever they are over 30 minutes apart.
SELECT
    user_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS events,
    first(zone_id ORDER BY event_time, zone_id) AS zone_id
FROM (
    SELECT
        *,
        count(*) FILTER (silence > INTERVAL 30 MINUTES)
            OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM (
        SELECT
            sender_id AS user_id,
            event_time,
            zone_id,
            event_time - lag(event_time) OVER (PARTITION BY sender_id ORDER BY event_time)
                AS silence
        FROM zoned_events
        WHERE sender_id IS NOT NULL AND event_time::DATE BETWEEN date - 3 AND date + 1
    )
)
GROUP BY user_id, session_no
