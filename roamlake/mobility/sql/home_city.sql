-- The city of each sender's latest stay of more than 27 days.
SELECT user_id, zone_id AS home_zone, city AS home_city
FROM city_stays
JOIN zones USING (zone_id)
WHERE is_home
