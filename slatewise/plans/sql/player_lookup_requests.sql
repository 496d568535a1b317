WITH asked AS (
    SELECT DISTINCT request_id, try_cast(regexp_extract(route[19:], '^[0-9]{1,18}$') AS BIGINT) AS player_id
    FROM api_requests
    WHERE starts_with(route, '/analytics/player/')
)
SELECT DISTINCT request_id, asked.player_id,
    CASE WHEN asked.player_id IS NULL THEN 'invalid' WHEN players.player_id IS NULL THEN 'not_found' ELSE 'found' END
        AS outcome,
    name, team, position, if(isnan(fantasy_points), NULL, fantasy_points) AS fantasy_points, salary
FROM asked LEFT JOIN players ON asked.player_id = players.player_id
