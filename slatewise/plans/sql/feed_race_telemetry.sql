WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'race' AND http_status = 200
        AND endpoint IN ('position', 'pit', 'stints', 'intervals', 'weather', 'race_control')
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
)
SELECT payload_id, record_no, endpoint,
    try_cast(r ->> 'session_key' AS BIGINT) AS session_key,
    try_cast(r ->> 'driver_number' AS INT) AS driver_number,
    r ->> 'date' AS date,
    try_cast(r ->> 'position' AS INT) AS position,
    try_cast(r ->> 'lap_number' AS INT) AS lap_number,
    try_cast(r ->> 'pit_duration' AS DOUBLE) AS pit_duration,
    try_cast(r ->> 'stint_number' AS INT) AS stint_number,
    r ->> 'compound' AS compound,
    try_cast(r ->> 'lap_start' AS INT) AS lap_start,
    try_cast(r ->> 'lap_end' AS INT) AS lap_end,
    try_cast(r ->> 'interval' AS DOUBLE) AS gap_to_next,
    try_cast((r -> 'gap_to_leader')::VARCHAR AS DOUBLE) AS gap_to_leader,
    if(json_type(r, 'gap_to_leader') = 'VARCHAR', r ->> 'gap_to_leader', NULL) AS gap_text,
    try_cast(r ->> 'air_temperature' AS DOUBLE) AS air_temperature,
    try_cast(r ->> 'track_temperature' AS DOUBLE) AS track_temperature,
    try_cast(r ->> 'humidity' AS DOUBLE) AS humidity,
    try_cast(r ->> 'pressure' AS DOUBLE) AS pressure,
    try_cast(r ->> 'rainfall' AS DOUBLE) AS rainfall,
    try_cast(r ->> 'wind_speed' AS DOUBLE) AS wind_speed,
    try_cast(r ->> 'wind_direction' AS DOUBLE) AS wind_direction,
    r ->> 'category' AS category,
    r ->> 'flag' AS flag,
    r ->> 'message' AS message
FROM records
