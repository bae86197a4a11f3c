WITH paths AS (
    SELECT list(regexp_replace(json_path, '\[''([^'']*)''\]', '."\1"', 'g') ORDER BY column_no)
        AS paths
    FROM path_list
), found AS (
    SELECT [json_extract_string(line_text, path) FOR path IN paths] AS v
    FROM nested_lines, paths
    WHERE regexp_matches(line_text, '[^ \t\r\n]')
)
SELECT
    v[1] AS artist,
    v[2] AS auth,
    v[3] AS first_name,
    v[4] AS gender,
    nullif(v[5], '')::INT AS item_in_session,
    v[6] AS last_name,
    nullif(v[7], '')::DECIMAL(18, 5) AS length,
    v[8] AS level,
    v[9] AS location,
    v[10] AS method,
    v[11] AS page,
    nullif(v[12], '')::DOUBLE AS registration,
    nullif(v[13], '')::BIGINT AS session_id,
    v[14] AS song,
    nullif(v[15], '')::INT AS status,
    nullif(v[16], '')::BIGINT AS ts,
    v[17] AS user_agent,
    nullif(v[18], '')::BIGINT AS user_id
FROM found
