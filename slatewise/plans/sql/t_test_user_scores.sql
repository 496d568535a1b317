WITH entries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(total_score), NULL, total_score) AS total_score,
        if(isnan(payout), NULL, payout) AS payout
    )
    FROM user_entries
), samples AS (
    SELECT user_id,
        count(total_score) FILTER (year(entry_time) = 2024) AS n_a,
        avg(total_score) FILTER (year(entry_time) = 2024) AS mean_a,
        var_pop(total_score) FILTER (year(entry_time) = 2024) AS var_a,
        count(total_score) FILTER (NOT year(entry_time) = 2024) AS n_b,
        avg(total_score) FILTER (NOT year(entry_time) = 2024) AS mean_b,
        var_pop(total_score) FILTER (NOT year(entry_time) = 2024) AS var_b
    FROM entries
    WHERE user_id IS NOT NULL AND year(entry_time) IN (2023, 2024)
    GROUP BY ALL
), tested AS (
    SELECT *, if(abs(mean_a - mean_b) < 1e-9, 0, mean_a - mean_b) AS difference, n_a + n_b - 2 AS degrees,
        difference / nullif(sqrt((n_a * var_a + n_b * var_b) / degrees * (1 / n_a + 1 / n_b)), 0) AS t_statistic,
        difference / nullif(sqrt((var_a + var_b) / 2), 0) AS cohens_d
    FROM samples
    WHERE n_a >= 2 AND n_b >= 2
), shaped AS (
    -- The p-value is an incomplete beta function, summed here as a power series from its nearer end.
    SELECT user_id, degrees / (degrees + t_statistic ** 2) AS x, t_statistic ** 2 < 2 AS is_mirrored,
        if(is_mirrored, 1, degrees) / 2 AS a, if(is_mirrored, degrees, 1) / 2 AS b,
        greatest(if(is_mirrored, 1 - x, x), 1e-300) AS y
    FROM tested
    WHERE x IS NOT NULL
), tails AS (
    SELECT user_id, abs(is_mirrored::INT - list_sum(list_transform(
        range((100 + 60 / -ln(y))::BIGINT),
        lambda k: exp(lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b) + (a + k) * ln(y) + b * ln(1 - y))
    ))) AS tail, if(tail < 1e-12, 0, tail) AS p_value
    FROM shaped
)
SELECT user_id, n_a, n_b, mean_a, mean_b, difference AS mean_difference, t_statistic, p_value, cohens_d,
    (p_value < 0.05) IS TRUE AS significant
FROM tested LEFT JOIN tails USING (user_id)
