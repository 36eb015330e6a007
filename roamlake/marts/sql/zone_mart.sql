-- Events and new users per zone, by week and by month.
SELECT
    month, week, zone_id,
    w.messages AS week_message,
    w.reactions AS week_reaction,
    w.subscriptions AS week_subscription,
    coalesce(week_user, 0) AS week_user,
    m.messages AS month_message,
    m.reactions AS month_reaction,
    m.subscriptions AS month_subscription,
    coalesce(month_user, 0) AS month_user
FROM (SELECT DISTINCT month, week, zone_id FROM zoned_events)
JOIN zone_weekly_activity w USING (week, zone_id)
JOIN zone_monthly_activity m USING (month, zone_id)
LEFT JOIN (SELECT DISTINCT week, zone_id, week_user FROM zone_registrations)
    USING (week, zone_id)
LEFT JOIN (SELECT DISTINCT month, zone_id, month_user FROM zone_registrations)
    USING (month, zone_id)
