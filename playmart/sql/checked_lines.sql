-- The non-blank lines of both flat log feeds, typed, with their outcome and first unfit column.
WITH lines AS (
    SELECT 'log' AS feed, * FROM log_lines
    UNION ALL
    SELECT 'suspect', * FROM suspect_lines
), objects AS (
    -- DuckDB's parser lets trailing commas and NaN through, so they are looked for outside strings.
    SELECT *, CASE
        WHEN regexp_matches(line_text, '^\s*\{') AND json_valid(line_text) AND NOT regexp_matches(
            regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'
        ) THEN line_text
    END AS j
    FROM lines
    WHERE regexp_matches(line_text, '[^ \t\r\n]')
), declared (place, name, json_key, kind) AS (
    VALUES
        (1, 'artist', 'artist', 'text'), (2, 'auth', 'auth', 'text'),
        (3, 'first_name', 'firstName', 'text'), (4, 'gender', 'gender', 'text'),
        (5, 'item_in_session', 'itemInSession', 'int'), (6, 'last_name', 'lastName', 'text'),
        (7, 'length', 'length', 'decimal'), (8, 'level', 'level', 'text'),
        (9, 'location', 'location', 'text'), (10, 'method', 'method', 'text'),
        (11, 'page', 'page', 'text'), (12, 'registration', 'registration', 'double'),
        (13, 'session_id', 'sessionId', 'bigint'), (14, 'song', 'song', 'text'),
        (15, 'status', 'status', 'int'), (16, 'ts', 'ts', 'bigint'),
        (17, 'user_agent', 'userAgent', 'text'), (18, 'user_id', 'userId', 'bigint')
), unfit AS (
    SELECT feed, file_path, line_no, arg_min(name, place) AS bad_column
    FROM (SELECT *, j ->> json_key AS v FROM objects, declared)
    WHERE json_type(j -> json_key) IN ('OBJECT', 'ARRAY') OR v <> '' AND NOT coalesce(CASE kind
        WHEN 'text' THEN true
        WHEN 'int' THEN v SIMILAR TO '-?\d+' AND try_cast(v AS INT) IS NOT NULL
        WHEN 'bigint' THEN v SIMILAR TO '-?\d+' AND try_cast(v AS BIGINT) IS NOT NULL
        WHEN 'decimal' THEN v SIMILAR TO '[-+.eE\d]+' AND try_cast(v AS DECIMAL(18, 5)) IS NOT NULL
        WHEN 'double' THEN v SIMILAR TO '[-+.eE\d]+' AND isfinite(try_cast(v AS DOUBLE))
    END, false)
    GROUP BY ALL
)
SELECT
    feed, file_path, line_no, j, bad_column,
    CASE WHEN j IS NULL THEN 'malformed' WHEN bad_column IS NULL THEN 'loaded' ELSE 'bad_value' END
        AS outcome,
    try_cast(regexp_extract(file_path, '(?:^|/)(\d{4}-\d\d-\d\d)[^/]*$', 1) AS DATE)
        AS delivery_date,
    j ->> 'artist' AS artist,
    j ->> 'auth' AS auth,
    j ->> 'firstName' AS first_name,
    j ->> 'gender' AS gender,
    try_cast(j ->> 'itemInSession' AS INT) AS item_in_session,
    j ->> 'lastName' AS last_name,
    try_cast(j ->> 'length' AS DECIMAL(18, 5)) AS length,
    j ->> 'level' AS level,
    j ->> 'location' AS location,
    j ->> 'method' AS method,
    j ->> 'page' AS page,
    try_cast(j ->> 'registration' AS DOUBLE) AS registration,
    try_cast(j ->> 'sessionId' AS BIGINT) AS session_id,
    j ->> 'song' AS song,
    try_cast(j ->> 'status' AS INT) AS status,
    try_cast(j ->> 'ts' AS BIGINT) AS ts,
    j ->> 'userAgent' AS user_agent,
    try_cast(j ->> 'userId' AS BIGINT) AS user_id
FROM objects
LEFT JOIN unfit USING (feed, file_path, line_no)
