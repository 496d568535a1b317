WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'race' AND http_status = 200 AND endpoint = 'stints'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
), kept AS (
    SELECT * FROM records
    WHERE (r ->> 'session_key') IS NOT NULL
        AND (r ->> 'driver_number') IS NOT NULL
        AND (r ->> 'stint_number') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r ->> 'session_key', r ->> 'driver_number', r ->> 'stint_number'
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
), used AS (
    SELECT (r ->> 'session_key')::BIGINT AS session_key, r ->> 'compound' AS compound, count(*) AS stints
    FROM kept
    WHERE compound IS NOT NULL
    GROUP BY ALL
)
SELECT *, stints / sum(stints) OVER (PARTITION BY session_key) AS stint_share FROM used
