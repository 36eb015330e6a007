-- How many days after their own time each day's events arrived.
SELECT
    date,
    count(*) AS row_count,
    count(*) FILTER (delay IS NULL) AS no_time,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay = 0) AS same_day,
    count(*) FILTER (delay BETWEEN 1 AND 7) AS within_week,
    count(*) FILTER (delay > 7) AS older,
    max(delay)::INTEGER AS max_delay_days
FROM (SELECT date, date - event_time::DATE AS delay FROM typed_events)
GROUP BY date
