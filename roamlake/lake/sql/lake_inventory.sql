-- What is stored per date and event type.
SELECT
    date,
    event_type,
    count(*) AS row_count,
    count(*) FILTER (located) AS located_rows,
    count(DISTINCT sender_id) AS senders,
    coalesce(sum(length(event.message)), 0)::BIGINT AS text_chars
FROM typed_events
GROUP BY date, event_type
