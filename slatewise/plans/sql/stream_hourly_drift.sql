WITH baseline AS (
    SELECT 'win_rate' AS column_name, win_rate AS value FROM user_profiles WHERE NOT isnan(win_rate)
), later AS (
    SELECT DISTINCT request_id, 'win_rate' AS column_name, date_trunc('hour', received_at) AS hour_start,
        try_cast((try_cast(body AS JSON) -> '$.features.win_rate')::VARCHAR AS DOUBLE) AS value
    FROM api_requests
    WHERE route = '/predict/risk-score' AND NOT isnan(value)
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
    SELECT column_name, hour_start, low, count(*) AS n_values,
        greatest(avg(if(value >= low AND (value < high OR value = high AND high = top), 1, 0)), 0.001) AS c
    FROM later JOIN bins USING (column_name)
    GROUP BY ALL
), stability AS (
    SELECT column_name, hour_start, n_values, sum((c - b) * ln(c / b)) AS psi
    FROM actual JOIN expected USING (column_name, low)
    GROUP BY ALL
)
SELECT hour_start, n_values, psi,
    CASE WHEN psi < 0.1 THEN 'No drift' WHEN psi < 0.25 THEN 'Moderate drift' ELSE 'Significant drift' END
        AS interpretation,
    psi >= 0.1 AS drifted
FROM stability
