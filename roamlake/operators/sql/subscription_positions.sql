-- The distinct places from which each user subscribed to each channel.
SELECT DISTINCT subscriber, channel_id, lat, lon, zone_id FROM located_subscriptions
