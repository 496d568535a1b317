WITH observations AS (
    SELECT DISTINCT * FROM experiment_metrics WHERE NOT isnan(metric_value) AND arm IN ('control', 'treatment')
), samples AS (
    SELECT experiment_id, metric,
        count(metric_value) FILTER (arm = 'treatment') AS n_a,
        avg(metric_value) FILTER (arm = 'treatment') AS mean_a,
        var_pop(metric_value) FILTER (arm = 'treatment') AS var_a,
        count(metric_value) FILTER (NOT arm = 'treatment') AS n_b,
        avg(metric_value) FILTER (NOT arm = 'treatment') AS mean_b,
        var_pop(metric_value) FILTER (NOT arm = 'treatment') AS var_b
    FROM observations
    GROUP BY ALL
), tested AS (
    SELECT *, if(abs(mean_a - mean_b) < 1e-9, 0, mean_a - mean_b) AS difference, n_a + n_b - 2 AS degrees,
        difference / nullif(sqrt((n_a * var_a + n_b * var_b) / degrees * (1 / n_a + 1 / n_b)), 0) AS t_statistic,
        difference / nullif(sqrt((var_a + var_b) / 2), 0) AS cohens_d
    FROM samples
    WHERE n_a >= 2 AND n_b >= 2
), shaped AS (
    -- The p-value is an incomplete beta function, summed here as a power series from its nearer end.
    SELECT experiment_id, metric, degrees / (degrees + t_statistic ** 2) AS x, t_statistic ** 2 < 2 AS is_mirrored,
        if(is_mirrored, 1, degrees) / 2 AS a, if(is_mirrored, degrees, 1) / 2 AS b,
        greatest(if(is_mirrored, 1 - x, x), 1e-300) AS y
    FROM tested
    WHERE x IS NOT NULL
), tails AS (
    SELECT experiment_id, metric, abs(is_mirrored::INT - list_sum(list_transform(
        range((100 + 60 / -ln(y))::BIGINT),
        lambda k: exp(lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b) + (a + k) * ln(y) + b * ln(1 - y))
    ))) AS tail, if(tail < 1e-12, 0, tail) AS p_value
    FROM shaped
)
SELECT experiment_id, metric, n_b AS n_control, n_a AS n_treatment, mean_b AS control_mean, mean_a AS treatment_mean,
    if(mean_b = 0, 0, difference / mean_b) AS lift, t_statistic, p_value, cohens_d,
    (p_value < 0.05) IS TRUE AS significant,
    CASE WHEN NOT significant THEN 'Gather more data' WHEN lift > 0 THEN 'Deploy treatment' ELSE 'Keep control' END
        AS recommendation
FROM tested LEFT JOIN tails USING (experiment_id, metric)
