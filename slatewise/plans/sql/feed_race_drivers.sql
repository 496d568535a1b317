WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'race' AND http_status = 200 AND endpoint = 'drivers'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
), kept AS (
    SELECT * FROM records
    WHERE (r ->> 'session_key') IS NOT NULL AND (r ->> 'driver_number') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r ->> 'session_key', r ->> 'driver_number'
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
), entrants AS (
    SELECT
        try_cast(r ->> 'session_key' AS BIGINT) AS session_key,
        try_cast(r ->> 'driver_number' AS INT) AS driver_number,
        r ->> 'broadcast_name' AS broadcast_name,
        r ->> 'full_name' AS full_name,
        r ->> 'name_acronym' AS name_acronym,
        r ->> 'team_name' AS team_name,
        r ->> 'team_colour' AS team_colour,
        r ->> 'country_code' AS country_code
    FROM kept
)
SELECT *,
    nullif(count(team_name) OVER (PARTITION BY session_key, team_name), 0) AS team_size,
    session_key = max(session_key) OVER () AS is_latest_session
FROM entrants
