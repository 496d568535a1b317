WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'race' AND http_status = 200 AND endpoint = 'weather'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
), kept AS (
    SELECT * FROM records
    WHERE (r ->> 'session_key') IS NOT NULL AND (r ->> 'date') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r ->> 'session_key', r ->> 'date'
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT
    try_cast(r ->> 'session_key' AS BIGINT) AS session_key,
    row_number() OVER (PARTITION BY r ->> 'session_key' ORDER BY (r ->> 'date') DESC)::INT AS recency,
    r ->> 'date' AS date,
    try_cast(r ->> 'air_temperature' AS DOUBLE) AS air_temperature,
    try_cast(r ->> 'track_temperature' AS DOUBLE) AS track_temperature,
    try_cast(r ->> 'humidity' AS DOUBLE) AS humidity,
    try_cast(r ->> 'pressure' AS DOUBLE) AS pressure,
    try_cast(r ->> 'rainfall' AS DOUBLE) AS rainfall,
    try_cast(r ->> 'wind_speed' AS DOUBLE) AS wind_speed,
    try_cast(r ->> 'wind_direction' AS DOUBLE) AS wind_direction
FROM kept
QUALIFY recency <= 20
