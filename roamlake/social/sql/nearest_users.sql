-- The five other senders closest to each sender's last position.
SELECT user_id, place::INTEGER AS place, other.neighbour_id, other.distance_m
FROM (
    SELECT user_id, unnest(closest) AS other, generate_subscripts(closest, 1) AS place
    FROM (
        SELECT
            a.user_id,
            min(
                {'distance_m': round(km_between(a, b) * 1000)::BIGINT, 'neighbour_id': b.user_id}, 5
            ) AS closest
        FROM last_positions a
        JOIN last_positions b ON a.user_id <> b.user_id
        GROUP BY a.user_id
    )
)
