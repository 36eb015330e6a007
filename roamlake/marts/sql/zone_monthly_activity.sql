-- Distinct events of each type per zone and month.
SELECT
    month,
    zone_id,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM distinct_zoned_events
GROUP BY month, zone_id
