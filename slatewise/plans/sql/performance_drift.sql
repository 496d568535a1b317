WITH used AS (
    SELECT *, scored_at::DATE AS scored_date
    FROM model_predictions
    WHERE task IN ('risk', 'market') AND NOT isnan(y_true) AND NOT isnan(y_pred)
), daily AS (
    SELECT task, model, scored_date, avg((y_true = y_pred)::INT) AS accuracy FROM used GROUP BY ALL
), compared AS (
    SELECT *, avg(accuracy) OVER earlier AS historical_mean, stddev_pop(accuracy) OVER earlier AS spread
    FROM daily
    WINDOW earlier AS (PARTITION BY task, model ORDER BY scored_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (spread), if(spread < 1e-9, 0, spread) AS historical_std,
    if(spread < 1e-9 OR abs(accuracy - historical_mean) < 1e-9 * spread, 0, (accuracy - historical_mean) / spread)
        AS z_score,
    (round(z_score, 9) < -2) IS TRUE AS degraded
FROM compared
