-- Each point of a sender with the hop that leads to it and its distance from their first point.
SELECT *, km_between(origin, here) AS hop_km, km_between(start, here) AS from_start_km
FROM (
    SELECT
        user_id,
        event_time,
        {'lat': lat, 'lon': lon} AS here,
        lag(event_time) OVER history AS origin_time,
        lag(here) OVER history AS origin,
        first(here) OVER history AS start
    FROM sightings
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, lat, lon)
)
