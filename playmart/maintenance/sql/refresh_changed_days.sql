SELECT
    start_time::DATE AS play_date,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT user_id) AS listeners,
    bool_or(is_new) AS rewritten
FROM (SELECT *, false AS is_new FROM facts UNION ALL SELECT *, true FROM new_facts)
GROUP BY play_date
