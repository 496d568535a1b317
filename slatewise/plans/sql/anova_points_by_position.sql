WITH lines AS (
    SELECT DISTINCT line_id, player_id, game_time, team, position, salary,
        nullif(COLUMNS('.*_avg|fantasy_points')::VARCHAR, 'nan')::DOUBLE
            AS '\0'
    FROM player_games
), centred AS (
    SELECT *, avg(fantasy_points) OVER (PARTITION BY team, position) AS group_mean
    FROM lines
    WHERE team IS NOT NULL AND position IS NOT NULL AND fantasy_points IS NOT NULL
), tested AS (
    SELECT team, count(*) AS n_values, count(DISTINCT position)::INT AS n_groups,
        n_groups - 1 AS d1, n_values - n_groups AS d2,
        var_pop(group_mean) * d2 / nullif(round(var_pop(fantasy_points - group_mean), 18) * d1, 0) AS f_statistic,
        coalesce(var_pop(group_mean) / nullif(var_pop(fantasy_points), 0), 0) AS eta_squared
    FROM centred
    GROUP BY team
    HAVING d1 > 0 AND d2 > 0
), shaped AS (
    -- The p-value is an incomplete beta function, summed here as a power series from its nearer end.
    SELECT team, d2 / (d2 + d1 * f_statistic) AS x, f_statistic < 2 AS is_mirrored,
        if(is_mirrored, d1, d2) / 2 AS a, if(is_mirrored, d2, d1) / 2 AS b,
        greatest(if(is_mirrored, 1 - x, x), 1e-300) AS y
    FROM tested
    WHERE x IS NOT NULL
), tails AS (
    SELECT team, abs(is_mirrored::INT - list_sum(list_transform(
        range((100 + 60 / -ln(y))::BIGINT),
        lambda k: exp(lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b) + (a + k) * ln(y) + b * ln(1 - y))
    ))) AS tail, if(tail < 1e-12, 0, tail) AS p_value
    FROM shaped
)
SELECT team, n_values, n_groups, f_statistic, p_value, eta_squared, (p_value < 0.05) IS TRUE AS significant
FROM tested LEFT JOIN tails USING (team)
