WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'cricket' AND http_status = 200 AND endpoint IN ('currentMatches', 'matches')
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS elements(r, record_no)
    WHERE (body ->> 'status') = 'success'
), shown AS (
    SELECT *, endpoint = 'currentMatches' AS is_live,
        list_transform(json_extract(r, '$.score[*]'), lambda s: CASE
            WHEN json_type(s) <> 'OBJECT' THEN s ->> '$'
            WHEN (s ->> 'r') <> '0' THEN concat(s ->> 'r', '/', s ->> 'w', ' (', s ->> 'o', ' ov)')
        END) AS lines
    FROM records
)
SELECT payload_id, record_no, endpoint,
    r ->> 'id' AS match_id,
    r ->> 'name' AS name,
    r ->> 'status' AS status,
    r ->> 'venue' AS venue,
    r ->> 'date' AS date,
    if(is_live, r ->> 'dateTimeGMT', NULL) AS date_time_gmt,
    r ->> 'matchType' AS match_type,
    r ->> '$.teams[0]' AS team_1,
    r ->> '$.teams[1]' AS team_2,
    if(is_live, coalesce(lines[1], ''), NULL) AS score_1,
    if(is_live, coalesce(lines[2], ''), NULL) AS score_2,
    if(is_live, r ->> 'series_id', NULL) AS series_id,
    try_cast(r ->> 'matchStarted' AS BOOLEAN) AS match_started,
    try_cast(r ->> 'matchEnded' AS BOOLEAN) AS match_ended
FROM shown
