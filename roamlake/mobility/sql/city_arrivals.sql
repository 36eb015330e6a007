-- Each sender's first minute and every change of city.
SELECT user_id, seen_at AS arrived_at, zone_id, from_zone
FROM track_steps
WHERE from_zone IS NULL OR from_zone <> zone_id
