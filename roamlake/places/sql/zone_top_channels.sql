-- The ten channels with most subscribers per zone and month.
SELECT
    zone_id,
    month,
    row_number() OVER (PARTITION BY zone_id, month ORDER BY subscribers DESC, channel_id)::INTEGER
        AS place,
    channel_id,
    subscribers,
    subscribers / everywhere AS local_share
FROM (
    SELECT zone_id, month, channel_id, count(DISTINCT subscriber) AS subscribers
    FROM located_subscriptions
    GROUP BY ALL
)
JOIN (
    SELECT month, channel_id, count(DISTINCT subscriber) AS everywhere
    FROM located_subscriptions
    GROUP BY ALL
) USING (month, channel_id)
QUALIFY place <= 10
