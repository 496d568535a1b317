WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'race' AND http_status = 200 AND endpoint = 'laps'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
), kept AS (
    SELECT * FROM records
    WHERE (r ->> 'session_key') IS NOT NULL
        AND (r ->> 'driver_number') IS NOT NULL
        AND (r ->> 'lap_number') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r ->> 'session_key', r ->> 'driver_number', r ->> 'lap_number'
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT
    try_cast(r ->> 'session_key' AS BIGINT) AS session_key,
    try_cast(r ->> 'driver_number' AS INT) AS driver_number,
    try_cast(r ->> 'lap_number' AS INT) AS lap_number,
    try_cast(regexp_extract(r ->> 'lap_duration', '^[-+.0-9eE]+$') AS DOUBLE) AS lap_duration,
    try_cast(r ->> 'duration_sector_1' AS DOUBLE) AS duration_sector_1,
    try_cast(r ->> 'duration_sector_2' AS DOUBLE) AS duration_sector_2,
    try_cast(r ->> 'duration_sector_3' AS DOUBLE) AS duration_sector_3,
    try_cast(r ->> 'is_pit_out_lap' AS BOOLEAN) AS is_pit_out_lap
FROM kept
