-- Unbroken runs of stays away from home that follow a stay at home.
SELECT
    user_id,
    min(arrived_at) AS left_at,
    last(next_arrival ORDER BY arrived_at) AS returned_at,
    count(*) AS stops,
    max(km) AS farthest_km
FROM (
    SELECT
        s.user_id,
        arrived_at,
        s.zone_id = home_zone AS at_home,
        km_between(home, visited) AS km,
        lead(arrived_at) OVER history AS next_arrival,
        count(*) FILTER (s.zone_id = home_zone) OVER history AS times_home
    FROM city_stays s
    JOIN home_city h ON h.user_id = s.user_id
    JOIN zones home ON home.zone_id = home_zone
    JOIN zones visited ON visited.zone_id = s.zone_id
    WINDOW history AS (PARTITION BY s.user_id ORDER BY arrived_at)
)
WHERE NOT at_home AND times_home > 0
GROUP BY user_id, times_home
