WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'odds' AND http_status = 200 AND endpoint IN ('odds', 'scores')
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
    WHERE endpoint = 'odds'
), kept AS (
    SELECT * FROM records
    WHERE endpoint = 'scores' AND (r ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r ->> 'id'
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
), finals AS (
    SELECT r ->> 'id' AS event_id, s ->> 'name' AS selection,
        try_cast(regexp_extract(last(s ->> 'score' ORDER BY s_no), '^[0-9]+$') AS HUGEINT) AS score
    FROM kept, unnest(json_extract(r, '$.scores[*]')) WITH ORDINALITY AS scores(s, s_no)
    WHERE (r ->> 'completed') = 'true' AND selection IN (r ->> 'home_team', r ->> 'away_team')
    GROUP BY ALL
), results AS (
    SELECT event_id, team.selection, (team.score > opponent.score)::INT AS result
    FROM finals AS team JOIN finals AS opponent USING (event_id)
    WHERE team.score <> opponent.score
), closing AS (
    SELECT event_id, bookmaker, selection, if(price > 0, 100, abs(price)) / (abs(price) + 100) AS p
    FROM outcomes
    WHERE market = 'h2h' AND (bookmaker || price) IS NOT NULL AND fetched_at < try_cast(commence_time AS TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY event_id, bookmaker, selection ORDER BY arrival DESC) = 1
)
SELECT bookmaker, count(*) AS quotes, avg(((p > 0.5) = (result = 1))::INT) AS accuracy,
    avg(abs(p - result)) AS mean_calibration_error
FROM closing JOIN results USING (event_id, selection)
GROUP BY bookmaker
