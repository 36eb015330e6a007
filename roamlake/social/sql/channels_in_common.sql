-- Every two users with any channel in common.
SELECT
    a.subscriber AS user_left,
    b.subscriber AS user_right,
    count(*) AS shared_channels,
    min(a.channel_id) AS first_channel
FROM channel_members a
JOIN channel_members b ON a.channel_id = b.channel_id AND a.subscriber < b.subscriber
GROUP BY user_left, user_right
