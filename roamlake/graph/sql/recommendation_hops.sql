-- The fewest links of mutual contact, up to four, between each recommended pair.
WITH RECURSIVE links AS (
    SELECT user_id::VARCHAR AS one, contact_id::VARCHAR AS other FROM mutual_contacts
),
reached AS (
    SELECT DISTINCT user_left, user_left AS user_right, 0 AS steps FROM recommended_pairs
    UNION
    SELECT user_left, other, steps + 1 FROM reached JOIN links ON one = user_right WHERE steps < 4
)
SELECT user_left, user_right, min(steps) AS hops
FROM recommended_pairs
LEFT JOIN reached USING (user_left, user_right)
GROUP BY user_left, user_right
