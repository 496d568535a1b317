WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'cricket' AND http_status = 200 AND endpoint = 'series'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS elements(r, record_no)
    WHERE (body ->> 'status') = 'success'
), kept AS (
    SELECT * FROM records
    WHERE (r ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r ->> 'id'
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT
    r ->> 'id' AS series_id,
    r ->> 'name' AS name,
    r ->> 'startDate' AS start_date,
    r ->> 'endDate' AS end_date,
    coalesce(try_cast(r ->> 'odi' AS INT), 0) AS odi,
    coalesce(try_cast(r ->> 't20' AS INT), 0) AS t20,
    coalesce(try_cast(r ->> 'test' AS INT), 0) AS test,
    coalesce(try_cast(r ->> 'squads' AS INT), 0) AS squads,
    coalesce(try_cast(r ->> 'matches' AS INT), 0) AS matches
FROM kept
