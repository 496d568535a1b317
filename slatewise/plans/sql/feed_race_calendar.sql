WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'race' AND http_status = 200 AND endpoint = 'meetings'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
), kept AS (
    SELECT * FROM records
    WHERE (r ->> 'meeting_key') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r ->> 'meeting_key'
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT
    try_cast(r ->> 'meeting_key' AS BIGINT) AS meeting_key,
    r ->> 'meeting_name' AS meeting_name,
    r ->> 'meeting_official_name' AS meeting_official_name,
    r ->> 'location' AS location,
    r ->> 'country_name' AS country_name,
    r ->> 'date_start' AS date_start,
    try_cast(r ->> 'year' AS INT) AS year
FROM kept
WHERE year = if(EXISTS (FROM kept WHERE (r ->> 'year') = '2025'), 2025, 2024)
