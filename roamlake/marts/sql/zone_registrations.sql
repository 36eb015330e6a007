-- New users of the whole week and the whole month, wherever there is a registration.
SELECT DISTINCT
    month, week, zone_id,
    count(*) OVER (PARTITION BY zone_id, week) AS week_user,
    count(*) OVER (PARTITION BY zone_id, month) AS month_user
FROM user_registrations
