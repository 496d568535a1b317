WITH used AS (
    SELECT *, y_true - y_pred AS error
    FROM model_predictions
    WHERE task = 'performance' AND NOT isnan(y_true) AND NOT isnan(y_pred)
)
SELECT model, count(*) AS n_rows, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae,
    1 - avg(error ** 2) / nullif(var_pop(y_true), 0) AS r2, 100 * avg(abs(error / nullif(y_true, 0))) AS mape
FROM used
GROUP BY model
