-- Unique events of a known session, from the year 2000 on.
SELECT *
FROM unique_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts >= 946684800000
