-- One row per payload and date, unless the payload came on one of the seven dates before.
SELECT
    date,
    event.message_id,
    event.message_from AS sender_id,
    event.reaction_from AS reactor_id,
    event.user AS subscriber,
    event.subscription_channel AS channel_id,
    coalesce(event.datetime, event.message_ts) AS time_text
FROM (SELECT DISTINCT event, date FROM input_events WHERE event IS NOT NULL)
QUALIFY coalesce(date - lag(date) OVER (PARTITION BY event ORDER BY date) > 7, true)
