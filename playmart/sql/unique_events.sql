-- The history with identical rows counted once.
SELECT DISTINCT * FROM activity_log
