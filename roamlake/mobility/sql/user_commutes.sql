-- The map cells where each sender writes on most nights and on most working days.
WITH usual AS (
    SELECT
        user_id,
        CASE
            WHEN hour(shown) NOT BETWEEN 7 AND 19 THEN 'home'
            WHEN isodow(shown) <= 5 AND hour(shown) BETWEEN 9 AND 16 THEN 'work'
        END AS place,
        (cell_y + 0.5) / 128 AS lat,
        (cell_x + 0.5) / 128 AS lon,
        count(DISTINCT shown::DATE) AS days
    FROM (
        SELECT
            sender_id AS user_id,
            wall_time(event_time, tz) AS shown,
            floor(e.lat * 128) AS cell_y,
            floor(e.lon * 128) AS cell_x
        FROM zoned_events e
        JOIN zones USING (zone_id)
    )
    GROUP BY user_id, place, cell_y, cell_x
    QUALIFY row_number() OVER (PARTITION BY user_id, place ORDER BY days DESC, cell_y, cell_x) = 1
)
SELECT
    user_id,
    h.lat AS home_lat, h.lon AS home_lon, h.days AS home_days,
    w.lat AS work_lat, w.lon AS work_lon, w.days AS work_days,
    km_between(h, w) AS commute_km
FROM usual h
JOIN usual w USING (user_id)
WHERE h.place = 'home' AND w.place = 'work'
