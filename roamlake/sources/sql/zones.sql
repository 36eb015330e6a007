-- The cities with a usable centre, and their time zones.
SELECT zone_id, city, lat, lon, time_zone_of(city) AS tz
FROM (SELECT id AS zone_id, city, plain_decimal(lat) AS lat, plain_decimal(lng) AS lon FROM cities)
WHERE abs(lat) <= 90 AND abs(lon) <= 180
