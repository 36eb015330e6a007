-- How far each sender moved along their points.
SELECT
    user_id,
    count(*) AS points,
    count(DISTINCT event_time::DATE) AS active_days,
    coalesce(sum(hop_km) FILTER (origin IS NOT NULL), 0) AS total_km,
    coalesce(max(hop_km) FILTER (origin IS NOT NULL), 0) AS longest_hop_km,
    max(from_start_km) AS farthest_km
FROM point_hops
GROUP BY user_id
