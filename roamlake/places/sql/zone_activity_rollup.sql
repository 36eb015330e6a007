-- Distinct events and senders by week, by month and overall, per zone and across zones.
SELECT
    CASE WHEN week IS NOT NULL THEN 'week' WHEN month IS NOT NULL THEN 'month' ELSE 'all' END
        AS period,
    coalesce(week, month) AS period_start,
    zone_id,
    count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions,
    count(DISTINCT sender_id) AS senders
FROM distinct_zoned_events
GROUP BY GROUPING SETS ((week), (month), ()), ROLLUP (zone_id)
HAVING count(*) > 0
