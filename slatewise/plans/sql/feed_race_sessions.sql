WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'race' AND http_status = 200 AND endpoint = 'sessions'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
), kept AS (
    SELECT * FROM records
    WHERE (r ->> 'session_key') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r ->> 'session_key'
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT
    try_cast(r ->> 'session_key' AS BIGINT) AS session_key,
    try_cast(r ->> 'meeting_key' AS BIGINT) AS meeting_key,
    r ->> 'session_type' AS session_type,
    r ->> 'date_start' AS date_start,
    try_cast(r ->> 'year' AS INT) AS year
FROM kept
