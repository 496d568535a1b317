WITH cells AS (
    SELECT 'user_entries' AS dataset, moment, column_name, value
    FROM (SELECT DISTINCT entry_id, entry_time AS moment, total_score, payout, rank::DOUBLE AS rank FROM user_entries)
    UNPIVOT (value FOR column_name IN (total_score, payout, rank))
    UNION ALL
    SELECT 'market_odds', moment, column_name, value
    FROM (SELECT DISTINCT event_id, "timestamp" AS moment, COLUMNS('_line|_odds|result')::DOUBLE FROM market_odds)
    UNPIVOT (value FOR column_name IN (opening_line, closing_line, opening_odds, closing_odds, result))
), baseline AS (
    SELECT * FROM cells WHERE moment < '2024-01-01' AND NOT isnan(value)
), later AS (
    SELECT * FROM cells WHERE moment >= '2024-01-01' AND NOT isnan(value)
), edges AS (
    SELECT DISTINCT dataset, column_name,
        round(unnest(quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])), 9) AS low
    FROM baseline
    GROUP BY dataset, column_name
), bins AS (
    SELECT *, lead(low) OVER (same_column ORDER BY low) AS high, max(low) OVER same_column AS top
    FROM edges
    WINDOW same_column AS (PARTITION BY dataset, column_name)
), expected AS (
    SELECT dataset, column_name, low,
        greatest(avg(if(value >= low AND (value < high OR value = high AND high = top), 1, 0)), 0.001) AS b
    FROM baseline JOIN bins USING (dataset, column_name)
    GROUP BY ALL
), actual AS (
    SELECT dataset, column_name, low, count(*) AS n_values,
        greatest(avg(if(value >= low AND (value < high OR value = high AND high = top), 1, 0)), 0.001) AS c
    FROM later JOIN bins USING (dataset, column_name)
    GROUP BY ALL
), stability AS (
    SELECT dataset, column_name, n_values, sum((c - b) * ln(c / b)) AS psi
    FROM actual JOIN expected USING (dataset, column_name, low)
    GROUP BY ALL
), gaps AS (
    SELECT dataset, column_name, sum(old) OVER same_column AS n,
        abs(sum(old) OVER rising / n - sum(1 - old) OVER rising / sum(1 - old) OVER same_column) AS gap
    FROM (SELECT *, 1 AS old FROM baseline UNION ALL SELECT *, 0 FROM later)
    WINDOW same_column AS (PARTITION BY dataset, column_name),
        rising AS (PARTITION BY dataset, column_name ORDER BY value)
), tested AS (
    SELECT dataset, column_name, n::BIGINT AS n_baseline, n_values AS n_current, psi, max(gap) AS ks_statistic,
        ks_statistic * sqrt(n * n_values / (n + n_values)) AS x
    FROM gaps JOIN stability USING (dataset, column_name)
    GROUP BY dataset, column_name, n, n_values, psi
), tails AS (
    SELECT *,
        if(x < 0.05, 1, -2 * list_sum(list_transform(range(1, 200), lambda k: (-1) ** k * exp(-2 * (k * x) ** 2))))
            AS tail
    FROM tested
)
SELECT * EXCLUDE (x, tail), if(tail < 1e-12, 0, tail) AS p_value, psi >= 0.1 OR tail < 0.05 AS drifted FROM tails
