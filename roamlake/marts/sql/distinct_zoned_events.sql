-- Located events, in which rows that are equal in every column appear once.
SELECT DISTINCT * FROM zoned_events
