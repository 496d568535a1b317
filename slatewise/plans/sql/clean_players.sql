WITH numbers AS (
    FROM (
        SELECT DISTINCT player_id,
            nullif(COLUMNS('games_played|.*_avg|fg_pct|fantasy_points|salary|.*_score')::VARCHAR, 'nan')::DOUBLE
                AS '\0'
        FROM players
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (player_id))))
), texts AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS frequency
    FROM (SELECT DISTINCT player_id, name, team, position, injury_status FROM players)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (player_id))))
), filled AS (
    SELECT player_id, column_name, coalesce(value, median(value) OVER same_column) AS number
    FROM numbers
    WINDOW same_column AS (PARTITION BY column_name)
    QUALIFY 2 * count(value) OVER same_column >= count(*) OVER same_column
    UNION ALL BY NAME
    SELECT player_id, column_name,
        coalesce(value, first(value) OVER (same_text ORDER BY frequency DESC, value)) AS text
    FROM texts
    WINDOW same_text AS (PARTITION BY column_name)
    QUALIFY 2 * count(value) OVER same_text >= count(*) OVER same_text
), fenced AS (
    SELECT *, quantile_cont(number, [0.25, 0.75]) OVER (PARTITION BY column_name) AS q FROM filled
)
SELECT player_id,
    max(text) FILTER (column_name = 'name') AS name,
    max(text) FILTER (column_name = 'team') AS team,
    max(text) FILTER (column_name = 'position') AS position,
    max(number) FILTER (column_name = 'games_played') AS games_played,
    max(number) FILTER (column_name = 'points_avg') AS points_avg,
    max(number) FILTER (column_name = 'assists_avg') AS assists_avg,
    max(number) FILTER (column_name = 'rebounds_avg') AS rebounds_avg,
    max(number) FILTER (column_name = 'steals_avg') AS steals_avg,
    max(number) FILTER (column_name = 'blocks_avg') AS blocks_avg,
    max(number) FILTER (column_name = 'turnovers_avg') AS turnovers_avg,
    max(number) FILTER (column_name = 'fg_pct') AS fg_pct,
    max(number) FILTER (column_name = 'fantasy_points') AS fantasy_points,
    max(number) FILTER (column_name = 'salary') AS salary,
    max(number) FILTER (column_name = 'consistency_score') AS consistency_score,
    max(text) FILTER (column_name = 'injury_status') AS injury_status
FROM fenced
GROUP BY player_id
HAVING bool_and(number BETWEEN q[1] - 1.5 * (q[2] - q[1]) - 1e-9 AND q[2] + 1.5 * (q[2] - q[1]) + 1e-9)
