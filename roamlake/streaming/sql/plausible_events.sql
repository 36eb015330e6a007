-- The events whose own day is from three days before their date to one day after.
SELECT * FROM typed_events WHERE event_time::DATE BETWEEN date - 3 AND date + 1
