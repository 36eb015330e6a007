-- How each zone's events divide among the edited zones.
SELECT
    zone_id AS old_zone,
    new_zone,
    count(*) AS events,
    count(DISTINCT sender_id) AS senders,
    count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share
FROM zoned_events
JOIN (
    SELECT p.lat, p.lon, min({'km': km_between(p, z), 'id': zone_id}).id AS new_zone
    FROM (SELECT DISTINCT lat, lon FROM zoned_events) p
    CROSS JOIN edited_zones z
    GROUP BY p.lat, p.lon
) USING (lat, lon)
GROUP BY zone_id, new_zone
