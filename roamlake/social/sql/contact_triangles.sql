-- The pairs among each user's mutual contacts that are mutual contacts themselves.
SELECT
    user_id,
    contacts,
    coalesce(closed, 0) AS triangles,
    2 * triangles / nullif(contacts * (contacts - 1), 0) AS clustering
FROM (SELECT user_id, count(*) AS contacts FROM mutual_contacts GROUP BY user_id)
LEFT JOIN (
    SELECT a.user_id, count(*) AS closed
    FROM mutual_contacts a
    JOIN mutual_contacts b ON b.user_id = a.user_id AND a.contact_id < b.contact_id
    JOIN mutual_contacts c ON c.user_id = a.contact_id AND c.contact_id = b.contact_id
    GROUP BY a.user_id
) USING (user_id)
