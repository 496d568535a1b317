WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'basketball' AND http_status = 200 AND endpoint = 'stats'
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS elements(r, record_no)
), lines AS (
    SELECT *, (r ->> '$.player.id')::BIGINT AS player_id,
        try_cast(coalesce(r ->> '$.game.id', r ->> 'game') AS BIGINT) AS game_id,
        (r ->> 'pts')::INT + 1.5 * (r ->> 'ast')::INT + 1.25 * (r ->> 'reb')::INT + 2 * (r ->> 'stl')::INT
            + 2 * (r ->> 'blk')::INT - 0.5 * (r ->> 'turnover')::INT AS points
    FROM records
), kept AS (
    SELECT * FROM lines
    WHERE player_id IS NOT NULL AND game_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id, game_id
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT player_id, game_id,
    concat(r ->> '$.player.first_name', ' ', r ->> '$.player.last_name') AS player_name,
    r ->> '$.team.full_name' AS team,
    r ->> 'min' AS minutes,
    try_cast(r ->> 'pts' AS INT) AS pts,
    try_cast(r ->> 'ast' AS INT) AS ast,
    try_cast(r ->> 'reb' AS INT) AS reb,
    try_cast(r ->> 'stl' AS INT) AS stl,
    try_cast(r ->> 'blk' AS INT) AS blk,
    try_cast(r ->> 'turnover' AS INT) AS turnover,
    try_cast(r ->> 'fg_pct' AS DOUBLE) AS fg_pct,
    try_cast(r ->> 'fg3_pct' AS DOUBLE) AS fg3_pct,
    try_cast(r ->> 'ft_pct' AS DOUBLE) AS ft_pct,
    try_cast(r ->> 'fgm' AS INT) AS fgm,
    try_cast(r ->> 'fga' AS INT) AS fga,
    try_cast(r ->> 'fg3m' AS INT) AS fg3m,
    try_cast(r ->> 'fg3a' AS INT) AS fg3a,
    try_cast(r ->> 'ftm' AS INT) AS ftm,
    try_cast(r ->> 'fta' AS INT) AS fta,
    try_cast(r ->> 'oreb' AS INT) AS oreb,
    try_cast(r ->> 'dreb' AS INT) AS dreb,
    try_cast(r ->> 'pf' AS INT) AS pf,
    round_even(points * 10, 0)::DOUBLE / 10 AS fantasy_points
FROM kept
