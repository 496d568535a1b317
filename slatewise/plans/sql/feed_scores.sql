WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'odds' AND http_status = 200 AND endpoint = 'scores'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
), events AS (
    SELECT r, payload_id, record_no,
        r ->> 'id' AS event_id,
        r ->> 'sport_key' AS sport,
        r ->> 'home_team' AS home_team,
        r ->> 'away_team' AS away_team,
        r ->> 'commence_time' AS commence_time,
        try_cast(r ->> 'completed' AS BOOLEAN) AS completed
    FROM records
)
SELECT * EXCLUDE (r),
    list_filter(json_extract(r, '$.scores[*]'), lambda s: (s ->> 'name') = home_team)[-1] ->> 'score' AS home_score,
    list_filter(json_extract(r, '$.scores[*]'), lambda s: (s ->> 'name') = nullif(away_team, home_team))[-1] ->> 'score'
        AS away_score
FROM events
