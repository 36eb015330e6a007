-- The root mean square of the straight lines from each sender's points to their middle.
SELECT user_id, count(*) AS points, 6371 * sqrt(avg(squared)) AS radius_km
FROM (
    SELECT
        user_id,
        cos(radians(lat)) * cos(radians(lon)) AS x,
        cos(radians(lat)) * sin(radians(lon)) AS y,
        sin(radians(lat)) AS z,
        pow(x - avg(x) OVER own, 2) + pow(y - avg(y) OVER own, 2) + pow(z - avg(z) OVER own, 2)
            AS squared
    FROM sightings
    WINDOW own AS (PARTITION BY user_id)
)
GROUP BY user_id
