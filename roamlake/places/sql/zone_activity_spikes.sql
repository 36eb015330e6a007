-- Each zone's daily events against its previous 27 days.
WITH daily AS (SELECT zone_id, date, count(*) AS events FROM zoned_events GROUP BY ALL),
filled AS (
    SELECT zone_id, date, coalesce(events, 0) AS events
    FROM (SELECT DISTINCT zone_id FROM daily)
    CROSS JOIN (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM daily
    )
    LEFT JOIN daily USING (zone_id, date)
)
SELECT
    zone_id,
    date,
    events,
    avg(events) OVER earlier AS usual,
    stddev_samp(events) OVER earlier AS spread,
    CASE WHEN min(events) OVER earlier < max(events) OVER earlier THEN (events - usual) / spread
        END AS score,
    coalesce(round(score, 6) > 3, false) AS is_spike
FROM filled
WINDOW earlier AS (PARTITION BY zone_id ORDER BY date ROWS BETWEEN 27 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 27
