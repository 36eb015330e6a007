-- Each time a sender wrote without a position, with their latest one of the 24 hours before.
SELECT gap.user_id, gap.event_time, donor.event_time AS donor_time, lat, lon, zone_id
FROM (
    SELECT DISTINCT sender_id AS user_id, event_time
    FROM typed_events
    WHERE NOT located AND sender_id IS NOT NULL AND event_time IS NOT NULL
) gap
LEFT JOIN sightings donor
    ON donor.user_id = gap.user_id
    AND donor.event_time BETWEEN gap.event_time - INTERVAL 24 HOURS AND gap.event_time
LEFT JOIN (SELECT DISTINCT lat, lon, zone_id FROM zoned_events) USING (lat, lon)
QUALIFY row_number() OVER (
    PARTITION BY gap.user_id, gap.event_time ORDER BY donor.event_time DESC, lat, lon
) = 1
