-- Pairs with a subscription match and no message between them.
SELECT user_left, user_right, count(*) AS matches, min(distance_km) AS closest_km
FROM subscription_matches
ANTI JOIN subscriber_contacts USING (user_left, user_right)
GROUP BY user_left, user_right
