-- When each pair first matched, and when they first wrote to each other if that was later.
SELECT user_left, user_right, min(complete_on) AS suggested_on, min(first_date) AS withdrawn_on
FROM subscription_matches
LEFT JOIN subscriber_contacts USING (user_left, user_right)
GROUP BY user_left, user_right
HAVING withdrawn_on IS NULL OR withdrawn_on > suggested_on
