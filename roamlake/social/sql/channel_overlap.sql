-- The ten channels whose subscribers are most like each channel's.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM channel_members)
SELECT
    channel_id,
    row_number() OVER (PARTITION BY channel_id ORDER BY jaccard DESC, other_channel)::INTEGER
        AS place,
    other_channel,
    shared_users,
    jaccard
FROM (
    SELECT
        a.channel_id,
        b.channel_id AS other_channel,
        count(*) AS shared_users,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a
    JOIN sized b ON a.subscriber = b.subscriber AND a.channel_id <> b.channel_id
    GROUP BY a.channel_id, b.channel_id, a.size, b.size
    HAVING shared_users >= 2
)
QUALIFY place <= 10
