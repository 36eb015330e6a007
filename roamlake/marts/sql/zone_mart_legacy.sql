-- The zone mart's first version: one event per message id, registrations from every zone.
WITH kept AS (
    SELECT *
    FROM zoned_events
    QUALIFY row_number() OVER (
        PARTITION BY message_id
        ORDER BY distance_km, zone_id, date, event_type, sender_id, event_time
    ) = 1
),
offered AS (
    SELECT DISTINCT
        month,
        week,
        count(sender_id) OVER (PARTITION BY zone_id, week) AS week_user,
        count(sender_id) OVER (PARTITION BY zone_id, month) AS month_user
    FROM (
        SELECT *
        FROM kept
        QUALIFY row_number() OVER (PARTITION BY sender_id ORDER BY date, event_time, zone_id) = 1
    )
),
counted AS (
    SELECT DISTINCT
        month, week, zone_id,
        count(*) FILTER (event_type = 'message') OVER weekly AS week_message,
        count(*) FILTER (event_type = 'reaction') OVER weekly AS week_reaction,
        count(*) FILTER (event_type = 'subscription') OVER weekly AS week_subscription,
        count(*) FILTER (event_type = 'message') OVER monthly AS month_message,
        count(*) FILTER (event_type = 'reaction') OVER monthly AS month_reaction,
        count(*) FILTER (event_type = 'subscription') OVER monthly AS month_subscription
    FROM kept
    WINDOW weekly AS (PARTITION BY zone_id, week), monthly AS (PARTITION BY zone_id, month)
)
SELECT
    month, week, zone_id,
    week_message, week_reaction, week_subscription, week_user,
    month_message, month_reaction, month_subscription, month_user
FROM counted
LEFT JOIN offered USING (month, week)
