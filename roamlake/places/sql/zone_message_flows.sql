-- Direct messages by the sender's zone and the zone where the recipient was last seen.
WITH sent AS (SELECT * FROM zoned_events WHERE sender_id IS NOT NULL AND event_time IS NOT NULL),
seen AS (
    SELECT *
    FROM sent
    QUALIFY row_number() OVER (PARTITION BY sender_id, event_time ORDER BY lat, lon) = 1
)
SELECT
    m.zone_id AS from_zone,
    r.zone_id AS to_zone,
    count(*) AS messages,
    count(DISTINCT (m.sender_id, m.recipient_id)) AS pairs,
    avg(km_between(m, r)) FILTER (r.zone_id IS NOT NULL) AS mean_km
FROM (SELECT * FROM sent WHERE event_type = 'message' AND recipient_id <> sender_id) m
ASOF LEFT JOIN seen r ON r.sender_id = m.recipient_id AND m.event_time >= r.event_time
GROUP BY from_zone, to_zone
