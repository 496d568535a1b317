WITH payloads AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at, try_cast(body AS JSON) AS body
    FROM feed_payloads
    WHERE feed = 'basketball' AND http_status = 200 AND endpoint IN ('stats', 'games')
), records AS (
    SELECT payload_id, endpoint, fetched_at, r, record_no::INT AS record_no
    FROM payloads, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS elements(r, record_no)
), lines AS (
    SELECT *, (r ->> '$.player.id')::BIGINT AS player_id,
        try_cast(coalesce(r ->> '$.game.id', r ->> 'game') AS BIGINT) AS game_id,
        (r ->> 'pts')::INT + 1.5 * (r ->> 'ast')::INT + 1.25 * (r ->> 'reb')::INT + 2 * (r ->> 'stl')::INT
            + 2 * (r ->> 'blk')::INT - 0.5 * (r ->> 'turnover')::INT AS points
    FROM records
    WHERE endpoint = 'stats'
), kept AS (
    SELECT * FROM lines
    WHERE player_id IS NOT NULL AND game_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id, game_id
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
), games AS (
    SELECT * FROM records
    WHERE endpoint = 'games' AND (r ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r ->> 'id'
        ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT player_id, count(*) AS games, avg(points::DOUBLE) AS fp_mean, coalesce(stddev_samp(points), 0) AS fp_std,
    list_avg(list(points::DOUBLE ORDER BY (games.r ->> 'date') DESC, game_id DESC)[:5]) AS last_5_mean,
    CASE WHEN last_5_mean > 1.05 * fp_mean THEN 1 WHEN last_5_mean < 0.95 * fp_mean THEN -1 ELSE 0 END AS trend_5g
FROM kept JOIN games ON game_id = (games.r ->> 'id')::BIGINT
WHERE points IS NOT NULL AND (games.r ->> 'date') IS NOT NULL
GROUP BY player_id
