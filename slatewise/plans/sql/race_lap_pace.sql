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
), timed AS (
    SELECT (r ->> 'session_key')::BIGINT AS session_key, (r ->> 'driver_number')::INT AS driver_number,
        try_cast(regexp_extract(r ->> 'lap_duration', '^[-+.0-9eE]+$') AS DOUBLE) AS lap_duration
    FROM kept
)
SELECT session_key, driver_number, count(*) AS laps, avg(lap_duration) AS avg_lap_duration,
    row_number() OVER (PARTITION BY session_key ORDER BY round(avg(lap_duration), 9), driver_number)::INT AS pace_rank
FROM timed
WHERE lap_duration IS NOT NULL
GROUP BY session_key, driver_number
