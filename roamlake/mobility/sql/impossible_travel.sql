-- Hops of over 100 km at over 1000 km/h.
SELECT
    user_id,
    origin_time AS from_time,
    event_time AS to_time,
    origin.lat AS from_lat,
    origin.lon AS from_lon,
    here.lat AS to_lat,
    here.lon AS to_lon,
    hop_km AS distance_km,
    hop_km / nullif(date_diff('microsecond', origin_time, event_time) / 3.6e9, 0) AS speed_kmh
FROM point_hops
WHERE origin IS NOT NULL AND hop_km > 100 AND (speed_kmh IS NULL OR speed_kmh > 1000)
