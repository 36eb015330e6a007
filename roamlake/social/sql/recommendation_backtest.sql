-- How many pairs recommended before 2022-04-25 wrote to each other later.
SELECT zone_id, band, count(*) AS pairs, count(first_date) AS converted, converted / pairs AS rate
FROM (
    SELECT
        user_left,
        user_right,
        floor(min(distance_km) / 0.25)::INTEGER AS band,
        first(zone_id ORDER BY distance_km, zone_id) AS zone_id
    FROM subscription_matches
    WHERE complete_on < DATE '2022-04-25'
    GROUP BY user_left, user_right
)
LEFT JOIN subscriber_contacts USING (user_left, user_right)
WHERE first_date IS NULL OR first_date >= DATE '2022-04-25'
GROUP BY zone_id, band
