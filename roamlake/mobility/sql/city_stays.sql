-- Each run of one city in a sender's track.
SELECT
    *,
    days > 27 AND stay_no = max(stay_no) FILTER (days > 27) OVER (PARTITION BY user_id) AS is_home
FROM (
    SELECT
        user_id,
        row_number() OVER history AS stay_no,
        zone_id,
        seen_at AS arrived_at,
        coalesce(lead(seen_at) OVER history, last_seen) AS ended_at,
        (ended_at::DATE - arrived_at::DATE)::INTEGER AS days
    FROM track_steps
    WHERE from_zone IS NULL OR from_zone <> zone_id
    WINDOW history AS (PARTITION BY user_id ORDER BY seen_at)
)
