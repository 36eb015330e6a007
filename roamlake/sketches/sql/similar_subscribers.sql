-- Users with at least three channels whose sets of channels have a Jaccard index of 0.5 or more.
WITH sizes AS (
    SELECT subscriber, count(*) AS size FROM channel_members GROUP BY subscriber HAVING size >= 3
)
SELECT
    user_left,
    user_right,
    shared_channels,
    shared_channels / (a.size + b.size - shared_channels) AS jaccard
FROM channels_in_common
JOIN sizes a ON a.subscriber = user_left
JOIN sizes b ON b.subscriber = user_right
WHERE jaccard >= 0.5
