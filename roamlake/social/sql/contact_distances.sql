-- The pairs in contact by the distance between their last positions.
SELECT from_km, count(*) AS pairs, count(*) FILTER (mutual) AS mutual_pairs
FROM (
    SELECT mutual, max(start) AS from_km
    FROM contact_pairs c
    JOIN last_positions a ON a.user_id = c.user_id
    JOIN last_positions b ON b.user_id = c.contact_id
    JOIN (SELECT unnest([0, 1, 2, 5, 10, 25, 100, 500]) AS start) ON km_between(a, b) >= start
    WHERE c.user_id < c.contact_id
    GROUP BY c.user_id, c.contact_id, mutual
)
GROUP BY from_km
