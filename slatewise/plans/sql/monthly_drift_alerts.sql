WITH cells AS (
    SELECT *, date_trunc('month', moment)::DATE AS month_start
    FROM (SELECT DISTINCT entry_id, entry_time AS moment, total_score, payout, rank::DOUBLE AS rank FROM user_entries)
    UNPIVOT (value FOR column_name IN (total_score, payout, rank))
), baseline AS (
    SELECT * FROM cells WHERE moment < '2024-01-01' AND NOT isnan(value)
), later AS (
    SELECT * FROM cells WHERE moment >= '2024-01-01' AND NOT isnan(value)
), edges AS (
    SELECT DISTINCT column_name,
        round(unnest(quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])), 9) AS low
    FROM baseline
    GROUP BY column_name
), bins AS (
    SELECT *, lead(low) OVER (same_column ORDER BY low) AS high, max(low) OVER same_column AS top
    FROM edges
    WINDOW same_column AS (PARTITION BY column_name)
), expected AS (
    SELECT column_name, low,
        greatest(avg(if(value >= low AND (value < high OR value = high AND high = top), 1, 0)), 0.001) AS b
    FROM baseline JOIN bins USING (column_name)
    GROUP BY ALL
), actual AS (
    SELECT column_name, month_start, low, count(*) AS n_values,
        greatest(avg(if(value >= low AND (value < high OR value = high AND high = top), 1, 0)), 0.001) AS c,
        avg((value NOT BETWEEN low AND top)::INT) AS share_outside
    FROM later JOIN bins USING (column_name)
    GROUP BY ALL
), stability AS (
    SELECT column_name, month_start, n_values, sum((c - b) * ln(c / b)) AS psi, min(share_outside) AS out_of_range_share
    FROM actual JOIN expected USING (column_name, low)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN psi < 0.1 THEN 'No drift' WHEN psi < 0.25 THEN 'Moderate drift' ELSE 'Significant drift' END
        AS interpretation,
    CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.1 THEN 'warning' END AS alert_level
FROM stability
