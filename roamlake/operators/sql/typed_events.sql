-- Every event with its payload fields as columns, its time, and whether its position is valid.
SELECT
    *,
    event.message_id,
    event.message_from AS sender_id,
    event.message_to AS recipient_id,
    event.user AS subscriber,
    event.subscription_channel AS channel_id,
    coalesce(event.datetime, event.message_ts) AS time_text,
    readable_time(time_text) AS event_time,
    coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS located,
    date_trunc('month', date)::DATE AS month,
    date_trunc('week', date)::DATE AS week
FROM input_events
