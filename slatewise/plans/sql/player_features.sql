WITH lines AS (
    SELECT DISTINCT line_id, player_id, game_time, team, position, salary,
        nullif(COLUMNS('.*_avg|fantasy_points')::VARCHAR, 'nan')::DOUBLE
            AS '\0'
    FROM player_games
), windowed AS (
    SELECT line_id, player_id, position, salary, fantasy_points AS fp, fp / nullif(salary, 0) AS points_per_dollar,
        avg(points_avg) OVER (history ROWS 2 PRECEDING) AS points_avg_rolling_3,
        avg(points_avg) OVER (history ROWS 4 PRECEDING) AS points_avg_rolling_5,
        avg(points_avg) OVER (history ROWS 9 PRECEDING) AS points_avg_rolling_10,
        avg(assists_avg) OVER (history ROWS 2 PRECEDING) AS assists_avg_rolling_3,
        avg(assists_avg) OVER (history ROWS 4 PRECEDING) AS assists_avg_rolling_5,
        avg(assists_avg) OVER (history ROWS 9 PRECEDING) AS assists_avg_rolling_10,
        avg(rebounds_avg) OVER (history ROWS 2 PRECEDING) AS rebounds_avg_rolling_3,
        avg(rebounds_avg) OVER (history ROWS 4 PRECEDING) AS rebounds_avg_rolling_5,
        avg(rebounds_avg) OVER (history ROWS 9 PRECEDING) AS rebounds_avg_rolling_10,
        avg(fantasy_points) OVER (history ROWS 2 PRECEDING) AS fantasy_points_rolling_3,
        avg(fantasy_points) OVER (history ROWS 4 PRECEDING) AS fantasy_points_rolling_5,
        avg(fantasy_points) OVER (history ROWS 9 PRECEDING) AS fantasy_points_rolling_10,
        avg(fantasy_points) OVER career AS fp_mean,
        coalesce(stddev_samp(fantasy_points) OVER career, 0) AS fp_std,
        quantile_cont(fantasy_points, 0.1) OVER career AS fp_floor,
        quantile_cont(fantasy_points, 0.9) OVER career AS fp_ceiling,
        median(salary) OVER () AS usual_salary,
        row_number() OVER (ORDER BY fantasy_points) AS overall_place,
        row_number() OVER (PARTITION BY position ORDER BY fantasy_points) AS position_place
    FROM lines
    WINDOW career AS (PARTITION BY player_id), history AS (PARTITION BY player_id ORDER BY game_time, line_id)
)
SELECT line_id, player_id, COLUMNS('_rolling_'), fp_mean, fp_std,
    least(greatest(coalesce(1 - fp_std / nullif(fp_mean, 0), 1), 0), 1) AS consistency_score,
    fp_floor, fp_ceiling, (fp_ceiling - fp_mean) / nullif(fp_mean, 0) AS upside_ratio,
    CASE
        WHEN fantasy_points_rolling_3 > 1.05 * fp_mean THEN 1 WHEN fantasy_points_rolling_3 < 0.95 * fp_mean THEN -1
        ELSE 0
    END AS trend_3g,
    CASE
        WHEN fantasy_points_rolling_5 > 1.05 * fp_mean THEN 1 WHEN fantasy_points_rolling_5 < 0.95 * fp_mean THEN -1
        ELSE 0
    END AS trend_5g,
    points_per_dollar,
    (points_per_dollar - avg(points_per_dollar) OVER ()) / nullif(stddev_samp(points_per_dollar) OVER (), 0)
        AS value_score,
    CASE
        WHEN salary <= 0 THEN NULL WHEN salary <= 0.6 * usual_salary THEN 'budget'
        WHEN salary <= usual_salary THEN 'mid' WHEN salary <= 1.4 * usual_salary THEN 'premium'
        WHEN salary > 0 THEN 'elite'
    END AS salary_tier,
    if(fp IS NULL OR position IS NULL, NULL, avg(position_place) OVER (PARTITION BY position, fp))
        / count(fp) OVER (PARTITION BY position) AS position_rank,
    if(fp IS NULL, NULL, avg(overall_place) OVER (PARTITION BY fp)) / count(fp) OVER () AS overall_rank
FROM windowed
