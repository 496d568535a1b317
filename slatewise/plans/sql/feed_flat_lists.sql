WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at,
        json_extract(try_cast(body AS JSON), if(feed = 'odds', '$', '$.data')) AS data
    FROM feed_payloads
    WHERE http_status = 200
        AND feed || '/' || endpoint IN ('basketball/teams', 'basketball/season_averages', 'odds/sports')
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no,
        CASE endpoint
            WHEN 'teams' THEN r ->> 'id'
            WHEN 'sports' THEN r ->> 'key'
            ELSE (r ->> 'player_id') || ':' || (r ->> 'season')
        END AS item_key
    FROM payloads, unnest(json_extract(data, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
), kept AS (
    SELECT * FROM records
    WHERE item_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, item_key
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT endpoint, item_key,
    r ->> 'full_name' AS full_name,
    r ->> 'abbreviation' AS abbreviation,
    r ->> 'conference' AS conference,
    r ->> 'division' AS division,
    r ->> 'title' AS title,
    try_cast(r ->> 'active' AS BOOLEAN) AS active,
    try_cast(r ->> 'player_id' AS BIGINT) AS player_id,
    try_cast(r ->> 'season' AS INT) AS season,
    try_cast(r ->> 'games_played' AS INT) AS games_played,
    try_cast(r ->> 'pts' AS DOUBLE) AS pts,
    try_cast(r ->> 'ast' AS DOUBLE) AS ast,
    try_cast(r ->> 'reb' AS DOUBLE) AS reb
FROM kept
