-- The distinct positions that each sender had in each minute.
SELECT DISTINCT user_id, date_trunc('minute', event_time) AS seen_at, lat, lon FROM sightings
