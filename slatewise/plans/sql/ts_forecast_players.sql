WITH lines AS (
    SELECT DISTINCT line_id, player_id, game_time, team, position, salary,
        nullif(COLUMNS('.*_avg|fantasy_points')::VARCHAR, 'nan')::DOUBLE
            AS '\0'
    FROM player_games
), series AS (
    SELECT player_id, max(game_time) AS last_time,
        list(fantasy_points ORDER BY game_time DESC, line_id DESC) FILTER (fantasy_points IS NOT NULL) AS newest_first
    FROM lines
    GROUP BY player_id
), levels AS (
    SELECT player_id, last_time, 1.96 * list_stddev_pop(newest_first[:20]) AS margin,
        unnest(['exponential', 'moving_average']) AS method,
        unnest([newest_first[1], list_avg(newest_first[:5])]) AS forecast
    FROM series
    WHERE len(newest_first) > 0
)
SELECT player_id, method, days_ahead, last_time + to_days(days_ahead) AS forecast_time, forecast,
    forecast - margin AS lower_bound, forecast + margin AS upper_bound
FROM (SELECT *, unnest(range(1, 11))::INT AS days_ahead FROM levels)
