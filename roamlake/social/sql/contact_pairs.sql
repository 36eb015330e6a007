-- Every ordered pair of users with a message between them in either direction.
SELECT
    user_id,
    contact_id,
    min(date) AS first_date,
    max(date) AS last_date,
    count(DISTINCT sent) = 2 AS mutual,
    bool_or(located) AS located
FROM (
    SELECT sender_id AS user_id, recipient_id AS contact_id, date, located, true AS sent
    FROM message_links
    UNION ALL
    SELECT recipient_id, sender_id, date, located, false FROM message_links
)
GROUP BY user_id, contact_id
