WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'basketball' AND http_status = 200 AND endpoint = 'players'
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
    try_cast(r ->> 'id' AS BIGINT) AS player_id,
    r ->> 'first_name' AS first_name,
    r ->> 'last_name' AS last_name,
    r ->> 'position' AS position,
    r ->> 'height' AS height,
    r ->> 'weight' AS weight,
    r ->> 'jersey_number' AS jersey_number,
    r ->> 'college' AS college,
    r ->> 'country' AS country,
    try_cast(r ->> 'draft_year' AS INT) AS draft_year,
    try_cast(r ->> 'draft_round' AS INT) AS draft_round,
    try_cast(r ->> 'draft_number' AS INT) AS draft_number,
    r ->> '$.team.full_name' AS team_name,
    r ->> '$.team.abbreviation' AS team_abbreviation,
    r ->> '$.team.conference' AS conference,
    r ->> '$.team.division' AS division
FROM kept
