-- Each zone's events by local weekday and hour.
SELECT
    zone_id,
    isodow(wall_time(event_time, tz))::INTEGER AS weekday,
    hour(wall_time(event_time, tz))::INTEGER AS hour,
    count(*) AS events,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions,
    count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share
FROM zoned_events
JOIN zones USING (zone_id)
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
