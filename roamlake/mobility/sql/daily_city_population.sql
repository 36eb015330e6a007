-- Who is in each city at the end of each day, by their latest minute in the 28 days up to it.
SELECT
    day,
    zone_id,
    count(*) FILTER (home_zone = zone_id) AS residents,
    count(*) FILTER (home_zone <> zone_id) AS visitors,
    count(*) FILTER (home_zone IS NULL) AS unsettled
FROM (
    SELECT user_id, seen_at::DATE + age::INTEGER AS day, arg_max(zone_id, seen_at) AS zone_id
    FROM user_minute_zone
    CROSS JOIN generate_series(0, 27) AS ages(age)
    GROUP BY ALL
)
LEFT JOIN home_city USING (user_id)
WHERE day BETWEEN DATE '2022-03-01' AND DATE '2022-05-24'
GROUP BY day, zone_id
