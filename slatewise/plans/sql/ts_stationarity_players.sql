WITH lines AS (
    SELECT DISTINCT line_id, player_id, game_time, team, position, salary,
        nullif(COLUMNS('.*_avg|fantasy_points')::VARCHAR, 'nan')::DOUBLE
            AS '\0'
    FROM player_games
), halves AS (
    SELECT *, 2 * row_number() OVER (career ORDER BY game_time, line_id) <= count(*) OVER career AS is_early
    FROM lines
    WHERE fantasy_points IS NOT NULL
    WINDOW career AS (PARTITION BY player_id)
), samples AS (
    SELECT player_id,
        count(fantasy_points) FILTER (is_early) AS n_a,
        avg(fantasy_points) FILTER (is_early) AS mean_a,
        var_pop(fantasy_points) FILTER (is_early) AS var_a,
        count(fantasy_points) FILTER (NOT is_early) AS n_b,
        avg(fantasy_points) FILTER (NOT is_early) AS mean_b,
        var_pop(fantasy_points) FILTER (NOT is_early) AS var_b
    FROM halves
    GROUP BY ALL
), tested AS (
    SELECT *, if(abs(mean_a - mean_b) < 1e-9, 0, mean_a - mean_b) AS difference, n_a + n_b - 2 AS degrees,
        difference / nullif(sqrt((n_a * var_a + n_b * var_b) / degrees * (1 / n_a + 1 / n_b)), 0) AS t_statistic
    FROM samples
    WHERE n_a >= 2 AND n_b >= 2
), shaped AS (
    -- The p-value is an incomplete beta function, summed here as a power series from its nearer end.
    SELECT player_id, degrees / (degrees + t_statistic ** 2) AS x, t_statistic ** 2 < 2 AS is_mirrored,
        if(is_mirrored, 1, degrees) / 2 AS a, if(is_mirrored, degrees, 1) / 2 AS b,
        greatest(if(is_mirrored, 1 - x, x), 1e-300) AS y
    FROM tested
    WHERE x IS NOT NULL
), tails AS (
    SELECT player_id, abs(is_mirrored::INT - list_sum(list_transform(
        range((100 + 60 / -ln(y))::BIGINT),
        lambda k: exp(lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b) + (a + k) * ln(y) + b * ln(1 - y))
    ))) AS tail, if(tail < 1e-12, 0, tail) AS p_value
    FROM shaped
)
SELECT player_id, n_a + n_b AS n_values, mean_a AS mean_first, mean_b AS mean_second,
    var_a / nullif(var_b, 0) AS variance_ratio, t_statistic, p_value,
    (p_value > 0.05 AND round(variance_ratio, 9) > 0.5 AND round(variance_ratio, 9) < 2) IS TRUE AS is_stationary
FROM tested LEFT JOIN tails USING (player_id)
