-- Events with a believable time per zone and UTC hour.
SELECT
    zone_id,
    date_trunc('hour', event_time) AS hour_start,
    count(*) AS events,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM zoned_events
WHERE event_time::DATE BETWEEN date - 3 AND date + 1
GROUP BY ALL
