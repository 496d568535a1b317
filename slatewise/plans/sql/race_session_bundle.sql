WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'race' AND http_status = 200
        AND endpoint IN ('sessions', 'drivers', 'laps', 'position', 'stints', 'weather')
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
), identified AS (
    SELECT *, (r ->> 'session_key')::BIGINT AS session_key,
        CASE endpoint
            WHEN 'sessions' THEN ''
            WHEN 'drivers' THEN r ->> 'driver_number'
            WHEN 'laps' THEN (r ->> 'driver_number') || '/' || (r ->> 'lap_number')
            WHEN 'position' THEN (r ->> 'driver_number') || '/' || (r ->> 'date')
            WHEN 'stints' THEN (r ->> 'driver_number') || '/' || (r ->> 'stint_number')
            WHEN 'weather' THEN r ->> 'date'
        END AS item
    FROM records
), kept AS (
    SELECT * FROM identified
    WHERE session_key IS NOT NULL AND item IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, session_key, item
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT session_key,
    (max(r ->> 'meeting_key') FILTER (endpoint = 'sessions'))::BIGINT AS meeting_key,
    max(r ->> 'session_type') FILTER (endpoint = 'sessions') AS session_type,
    max(r ->> 'date_start') FILTER (endpoint = 'sessions') AS date_start,
    (max(r ->> 'year') FILTER (endpoint = 'sessions'))::INT AS year,
    count(*) FILTER (endpoint = 'drivers') AS drivers,
    count(*) FILTER (endpoint = 'laps') AS laps,
    count(*) FILTER (endpoint = 'position') AS positions,
    count(*) FILTER (endpoint = 'stints') AS stints,
    count(*) FILTER (endpoint = 'weather') AS weather_readings
FROM kept
GROUP BY session_key
