WITH payloads AS (
    SELECT DISTINCT payload_id, feed, endpoint, fetched_at, http_status, try_cast(body AS JSON) AS document
    FROM feed_payloads
), judged AS (
    SELECT *, if(feed IN ('race', 'odds'), document, json_extract(document, 'data')) AS data,
        coalesce(http_status = 200 AND CASE
            WHEN feed IN ('race', 'odds') THEN json_type(document) = 'ARRAY'
            WHEN feed = 'basketball' THEN json_type(document) = 'OBJECT'
            WHEN feed = 'cricket' THEN (document ->> 'status') = 'success'
        END, false) AS is_good
    FROM payloads
)
SELECT feed, endpoint, count(*) FILTER (is_good) AS accepted, count(*) FILTER (NOT is_good) AS rejected,
    coalesce(sum(json_array_length(data) + (len(json_keys(data)) > 0)::INT) FILTER (is_good), 0)::BIGINT AS records,
    last(payload_id ORDER BY fetched_at, payload_id) FILTER (is_good) AS latest_payload_id
FROM judged
GROUP BY feed, endpoint
