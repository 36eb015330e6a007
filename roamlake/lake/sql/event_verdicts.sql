-- The number of events per date and first fault.
SELECT
    date,
    CASE
        WHEN event IS NULL THEN 'no_payload'
        WHEN event_type IS NULL OR event_type NOT IN ('message', 'reaction', 'subscription')
            THEN 'bad_type'
        WHEN event_type = 'message' AND (message_id IS NULL OR sender_id IS NULL)
            OR event_type = 'reaction' AND message_id IS NULL
            OR event_type = 'subscription' AND (subscriber IS NULL OR channel_id IS NULL)
            THEN 'missing_id'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN coalesce(lat, lon) IS NOT NULL AND NOT located THEN 'bad_position'
        ELSE 'accepted'
    END AS verdict,
    count(*) AS row_count
FROM typed_events
GROUP BY ALL
