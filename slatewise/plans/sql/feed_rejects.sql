WITH judged AS (
    SELECT DISTINCT payload_id, feed, endpoint, http_status, try_cast(body AS JSON) AS document,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN feed = 'cricket' AND (document ->> 'status') IS DISTINCT FROM 'success' THEN 'api_error'
        END AS reason
    FROM feed_payloads
)
SELECT payload_id, feed, endpoint, http_status, reason,
    if(reason = 'api_error', coalesce(document ->> 'status', 'unknown'), NULL) AS api_status,
    if(reason = 'api_error', coalesce(document ->> 'info', ''), NULL) AS api_info
FROM judged
WHERE reason IS NOT NULL
