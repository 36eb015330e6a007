-- Each sender's current city, home city, itinerary and local time.
SELECT
    user_id,
    arg_max(city, stay_no) AS act_city,
    max(city) FILTER (is_home) AS home_city,
    count(*) AS travel_count,
    list(city ORDER BY stay_no) AS travel_array,
    arg_max(wall_time(ended_at, tz), stay_no) AS local_time
FROM city_stays
JOIN zones USING (zone_id)
GROUP BY user_id
