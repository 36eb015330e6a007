-- Long stays in another city than the long stay before.
SELECT
    user_id,
    arrived_at AS moved_at,
    lag(zone_id) OVER history AS from_zone,
    zone_id AS to_zone,
    lag(days) OVER history AS days_before,
    days AS days_after
FROM city_stays
WHERE days > 27
WINDOW history AS (PARTITION BY user_id ORDER BY stay_no)
QUALIFY from_zone <> to_zone
