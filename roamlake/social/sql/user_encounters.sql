-- Senders who were under 0.1 km apart within ten minutes.
SELECT met.*, c.user_id IS NOT NULL AS in_contact
FROM (
    SELECT
        least(a.user_id, b.user_id) AS user_left,
        greatest(a.user_id, b.user_id) AS user_right,
        min(a.event_time) AS first_met,
        max(a.event_time) AS last_met,
        count(DISTINCT a.event_time::DATE) AS days_met,
        min(km_between(a, b)) AS closest_km
    FROM sightings a
    JOIN sightings b ON b.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 10 MINUTES
    WHERE a.user_id <> b.user_id AND km_between(a, b) < 0.1
    GROUP BY user_left, user_right
) met
LEFT JOIN contact_pairs c ON c.user_id = user_left AND c.contact_id = user_right
