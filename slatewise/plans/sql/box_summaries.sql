WITH plotted AS (
    SELECT 'points_by_position' AS chart, position AS group_name, fantasy_points AS value
    FROM (SELECT DISTINCT * FROM players)
    UNION ALL
    SELECT 'movement_by_market', market_type, closing_line - opening_line FROM (SELECT DISTINCT * FROM market_odds)
), boxed AS (
    SELECT *, quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY chart, group_name) AS q,
        value BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS is_inside
    FROM plotted
    WHERE group_name IS NOT NULL AND NOT isnan(value)
)
SELECT chart, group_name, count(*) AS n_values, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(value) FILTER (is_inside) AS whisker_low, max(value) FILTER (is_inside) AS whisker_high,
    count(*) FILTER (NOT is_inside) AS n_outliers
FROM boxed
GROUP BY ALL
