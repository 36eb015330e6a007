-- Every two positions, under 1 km apart, at which different users subscribed to one channel.
SELECT
    a.channel_id,
    a.subscriber AS user_left,
    b.subscriber AS user_right,
    km_between(a, b) AS distance_km,
    a.zone_id,
    min(greatest(a.date, b.date)) AS complete_on
FROM located_subscriptions a
JOIN located_subscriptions b ON a.channel_id = b.channel_id AND a.subscriber < b.subscriber
WHERE km_between(a, b) < 1
GROUP BY a.channel_id, a.subscriber, b.subscriber, a.lat, a.lon, b.lat, b.lon, a.zone_id
