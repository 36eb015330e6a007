-- The activity nearest to each usable suburb.
WITH usable AS (
    SELECT *
    FROM (SELECT id, city, plain_decimal(lat) AS lat, plain_decimal(lng) AS lon FROM suburbs)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
),
spots AS (SELECT DISTINCT lat, lon FROM typed_events WHERE located),
assigned AS (
    SELECT p.lat, p.lon, min({'km': km_between(p, s), 'id': id}) AS nearest
    FROM spots p
    CROSS JOIN usable s
    GROUP BY p.lat, p.lon
)
SELECT
    id AS suburb_id,
    city AS name,
    count(nearest) AS events,
    count(DISTINCT sender_id) AS senders,
    avg(nearest.km) AS mean_km,
    max(nearest.km) AS max_km
FROM usable
LEFT JOIN (SELECT sender_id, nearest FROM typed_events JOIN assigned USING (lat, lon))
    ON nearest.id = id
GROUP BY id, city
