WITH markets AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(opening_line), NULL, opening_line) AS opening_line,
        if(isnan(closing_line), NULL, closing_line) AS closing_line
    )
    FROM market_odds
), tested AS (
    SELECT sport, market_type, count(*) AS n_pairs, n_pairs - 1 AS degrees,
        avg(closing_line - opening_line) AS mean_difference,
        mean_difference * sqrt(n_pairs) / nullif(stddev_samp(closing_line - opening_line), 0) AS t_statistic,
        mean_difference / nullif(sqrt((var_pop(opening_line) + var_pop(closing_line)) / 2), 0) AS cohens_d
    FROM markets
    WHERE sport IS NOT NULL AND market_type IS NOT NULL AND closing_line - opening_line IS NOT NULL
    GROUP BY sport, market_type
    HAVING n_pairs >= 2
), shaped AS (
    -- The p-value is an incomplete beta function, summed here as a power series from its nearer end.
    SELECT sport, market_type, degrees / (degrees + t_statistic ** 2) AS x, t_statistic ** 2 < 2 AS is_mirrored,
        if(is_mirrored, 1, degrees) / 2 AS a, if(is_mirrored, degrees, 1) / 2 AS b,
        greatest(if(is_mirrored, 1 - x, x), 1e-300) AS y
    FROM tested
    WHERE x IS NOT NULL
), tails AS (
    SELECT sport, market_type, abs(is_mirrored::INT - list_sum(list_transform(
        range((100 + 60 / -ln(y))::BIGINT),
        lambda k: exp(lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b) + (a + k) * ln(y) + b * ln(1 - y))
    ))) AS tail, if(tail < 1e-12, 0, tail) AS p_value
    FROM shaped
)
SELECT sport, market_type, n_pairs, mean_difference, t_statistic, p_value, cohens_d,
    (p_value < 0.05) IS TRUE AS significant
FROM tested LEFT JOIN tails USING (sport, market_type)
