WITH observations AS (
    SELECT DISTINCT * FROM experiment_metrics
    WHERE NOT isnan(metric_value) AND metric = 'conversion' AND arm IS NOT NULL
), cells AS (
    SELECT experiment_id, arm, metric_value, coalesce(n, 0) AS observed,
        in_arm * with_value / sum(n) OVER (PARTITION BY experiment_id) AS expected
    FROM (SELECT experiment_id, arm, count(*) AS in_arm FROM observations GROUP BY ALL)
    NATURAL JOIN (SELECT experiment_id, metric_value, count(*) AS with_value FROM observations GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT experiment_id, arm, metric_value, count(*) AS n FROM observations GROUP BY ALL)
), tested AS (
    SELECT experiment_id, sum(observed)::BIGINT AS n_values,
        count(DISTINCT arm) AS r, count(DISTINCT metric_value) AS c,
        ((r - 1) * (c - 1))::INT AS degrees_of_freedom,
        if(
            degrees_of_freedom = 1,
            sum(greatest(abs(observed - expected) - 0.5, 0) ** 2 / expected),
            sum((observed - expected) ** 2 / expected)
        ) AS chi2_statistic
    FROM cells
    GROUP BY experiment_id
    HAVING degrees_of_freedom > 0
), tails AS (
    -- The p-value is one minus the power series of the lower incomplete gamma function.
    SELECT *, degrees_of_freedom / 2 AS a, greatest(chi2_statistic / 2, 1e-300) AS x,
        1 - list_sum(list_transform(
            range((200 + 3 * x)::BIGINT), lambda k: exp((a + k) * ln(x) - x - lgamma(a + k + 1))
        )) AS tail
    FROM tested
)
SELECT experiment_id, n_values, degrees_of_freedom, chi2_statistic, if(tail < 1e-12, 0, tail) AS p_value,
    sqrt(chi2_statistic / (n_values * (least(r, c) - 1))) AS cramers_v, (p_value < 0.05) IS TRUE AS significant
FROM tails
