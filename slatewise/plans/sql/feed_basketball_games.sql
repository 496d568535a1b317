WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'basketball' AND http_status = 200 AND endpoint = 'games'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS elements(r, record_no)
), kept AS (
    SELECT * FROM records
    WHERE (r ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r ->> 'id'
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT
    try_cast(r ->> 'id' AS BIGINT) AS game_id,
    r ->> 'date' AS date,
    try_cast(r ->> 'season' AS INT) AS season,
    r ->> 'status' AS status,
    try_cast(r ->> 'period' AS INT) AS period,
    r ->> 'time' AS time,
    r ->> '$.home_team.full_name' AS home_team,
    try_cast(r ->> 'home_team_score' AS INT) AS home_score,
    r ->> '$.visitor_team.full_name' AS visitor_team,
    try_cast(r ->> 'visitor_team_score' AS INT) AS visitor_score,
    try_cast(r ->> 'postseason' AS BOOLEAN) AS postseason
FROM kept
