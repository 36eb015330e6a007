-- Runs of three or four stays that at least two senders have in common.
SELECT route, stops, count(DISTINCT user_id) AS travellers, count(*) AS occurrences
FROM (
    SELECT user_id, unnest([three, three || '>' || fourth]) AS route, unnest([3, 4]) AS stops
    FROM (
        SELECT
            user_id,
            zone_id || '>' || lead(zone_id) OVER onward || '>' || lead(zone_id, 2) OVER onward
                AS three,
            lead(zone_id, 3) OVER onward AS fourth
        FROM city_stays
        WINDOW onward AS (PARTITION BY user_id ORDER BY stay_no)
    )
)
WHERE route IS NOT NULL
GROUP BY route, stops
HAVING travellers >= 2
