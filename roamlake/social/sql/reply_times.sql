-- Each user's messages that follow one from the other side.
SELECT
    sender_id AS user_id,
    count(*) AS replies,
    min(minutes) AS fastest_minutes,
    avg(minutes) AS mean_minutes
FROM (
    SELECT
        sender_id,
        lag(sender_id) OVER conversation AS previous_sender,
        date_diff('microsecond', lag(event_time) OVER conversation, event_time) / 6e7 AS minutes
    FROM (
        SELECT DISTINCT sender_id, recipient_id, event_time
        FROM typed_events
        WHERE event_type = 'message' AND sender_id <> recipient_id AND event_time IS NOT NULL
    )
    WINDOW conversation AS (
        PARTITION BY least(sender_id, recipient_id), greatest(sender_id, recipient_id)
        ORDER BY event_time, sender_id
    )
)
WHERE previous_sender <> sender_id
GROUP BY sender_id
