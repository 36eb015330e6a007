-- Weekly moves from city to city.
SELECT
    date_trunc('week', seen_at)::DATE AS week,
    from_zone,
    zone_id AS to_zone,
    count(*) AS moves,
    count(DISTINCT user_id) AS travellers,
    median(date_diff('minute', seen_before, seen_at))::DOUBLE AS median_gap_minutes
FROM track_steps
WHERE from_zone <> zone_id
GROUP BY ALL
