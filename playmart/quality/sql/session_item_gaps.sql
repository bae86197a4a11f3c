WITH sessions AS (
    SELECT user_id, session_id, list(item) AS items, count(*) FILTER (n > 1) AS conflicting_items
    FROM (
        SELECT user_id, session_id, item_in_session AS item, count(*) AS n
        FROM unique_events
        WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session >= 0
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    user_id,
    session_id,
    list_max(items) AS last_item,
    last_item - len(items) + 1 AS missing_items,
    list_min([n FOR n IN range(len(items)) IF NOT list_contains(items, n)])::INT AS first_missing,
    conflicting_items
FROM sessions
WHERE missing_items > 0 OR conflicting_items > 0
