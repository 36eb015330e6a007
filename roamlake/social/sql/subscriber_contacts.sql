-- Contacts with their ids as text, in both orders.
SELECT user_id::VARCHAR AS user_left, contact_id::VARCHAR AS user_right, first_date
FROM contact_pairs
