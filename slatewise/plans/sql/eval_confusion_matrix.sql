WITH used AS (
    SELECT *
    FROM model_predictions
    WHERE task IN ('risk', 'market') AND y_true IN (0, 1, 2) AND y_pred IN (0, 1, 2)
), classes AS (
    SELECT DISTINCT task, model, unnest([y_true, y_pred])::INT AS class_label FROM used
), grid AS (
    SELECT task, model, a.class_label AS y_true, p.class_label AS y_pred
    FROM classes AS a JOIN classes AS p USING (task, model)
)
SELECT task, model, grid.y_true AS actual, grid.y_pred AS predicted, count(prediction_id) AS n_rows
FROM grid LEFT JOIN used USING (task, model, y_true, y_pred)
GROUP BY ALL
