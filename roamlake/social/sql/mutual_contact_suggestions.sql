-- Strangers with at least two mutual contacts in common.
SELECT
    a.contact_id AS user_left,
    b.contact_id AS user_right,
    count(*) AS common_contacts,
    sum(1 / ln(contacts)) AS score
FROM mutual_contacts a
JOIN mutual_contacts b ON a.user_id = b.user_id AND a.contact_id < b.contact_id
JOIN (SELECT user_id, count(*) AS contacts FROM mutual_contacts GROUP BY user_id) d
    ON d.user_id = a.user_id
ANTI JOIN contact_pairs c ON c.user_id = a.contact_id AND c.contact_id = b.contact_id
GROUP BY user_left, user_right
HAVING common_contacts >= 2
