WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'odds' AND http_status = 200 AND endpoint = 'odds'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS elements(r, record_no)
), outcomes AS (
    SELECT payload_id, fetched_at, r ->> 'id' AS event_id, r ->> 'sport_key' AS sport,
        r ->> 'home_team' AS home_team, r ->> 'away_team' AS away_team, r ->> 'commence_time' AS commence_time,
        b ->> 'title' AS bookmaker, m ->> 'key' AS market, o ->> 'name' AS selection,
        try_cast(o ->> 'price' AS DOUBLE) AS price, try_cast(o ->> 'point' AS DOUBLE) AS point,
        (fetched_at, payload_id, record_no, b_no, m_no, o_no) AS arrival
    FROM records,
        unnest(json_extract(r, '$.bookmakers[*]')) WITH ORDINALITY AS bookmakers(b, b_no),
        unnest(json_extract(b, '$.markets[*]')) WITH ORDINALITY AS markets(m, m_no),
        unnest(json_extract(m, '$.outcomes[*]')) WITH ORDINALITY AS offered(o, o_no)
)
SELECT * EXCLUDE (arrival) FROM outcomes
