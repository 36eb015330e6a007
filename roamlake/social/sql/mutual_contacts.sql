-- Different users who have each written to the other, in both orders.
SELECT user_id, contact_id FROM contact_pairs WHERE mutual AND user_id <> contact_id
