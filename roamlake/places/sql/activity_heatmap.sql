-- Events per map cell at three levels of detail.
SELECT
    cells_per_degree,
    floor(lat * cells_per_degree)::INTEGER AS cell_y,
    floor(lon * cells_per_degree)::INTEGER AS cell_x,
    count(*) AS events,
    count(*) FILTER (event_type = 'message') AS messages,
    count(DISTINCT sender_id) AS senders
FROM typed_events
CROSS JOIN (VALUES (1), (16), (256)) AS levels(cells_per_degree)
WHERE located
GROUP BY ALL
