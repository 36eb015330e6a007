-- The events within four radii of each city.
SELECT
    z.zone_id,
    radius_km,
    count(e.date) AS events,
    count(*) FILTER (e.zone_id = z.zone_id) AS own_events,
    count(DISTINCT sender_id) AS senders,
    avg(km_between(e, z)) FILTER (e.date IS NOT NULL) AS mean_km
FROM zones z
CROSS JOIN (VALUES (5), (25), (100), (500)) AS radii(radius_km)
LEFT JOIN zoned_events e ON km_between(e, z) < radius_km
GROUP BY z.zone_id, radius_km
