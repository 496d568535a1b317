WITH guards AS (
    SELECT DISTINCT player_id, name, team, position, games_played, salary, fantasy_points,
        fantasy_points / salary AS points_per_dollar
    FROM players
    WHERE position = 'PG' AND salary BETWEEN 3500 AND 12000 AND NOT isnan(fantasy_points)
), valued AS (
    SELECT *,
        (points_per_dollar - avg(points_per_dollar) OVER ()) / nullif(stddev_samp(points_per_dollar) OVER (), 0)
            AS value_score
    FROM guards
)
SELECT 'points' AS board, row_number() OVER (ORDER BY fantasy_points DESC, player_id)::INT AS place, *
FROM valued QUALIFY place <= 30
UNION ALL
SELECT 'value' AS board, row_number() OVER (ORDER BY points_per_dollar DESC, player_id)::INT AS place, *
FROM valued QUALIFY place <= 15
