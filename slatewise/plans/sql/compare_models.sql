WITH used AS (
    SELECT *, y_proba[2] AS score
    FROM model_predictions
    WHERE task IN ('performance', 'risk', 'market') AND NOT isnan(y_true) AND NOT isnan(y_pred)
), classes AS (
    SELECT DISTINCT task, model, unnest([y_true, y_pred])::INT AS class_label FROM used WHERE task <> 'performance'
), per_class AS (
    SELECT task, model, class_label, count(*) FILTER (y_true = class_label) AS support,
        coalesce(avg((y_true = y_pred)::INT) FILTER (y_pred = class_label), 0) AS class_precision,
        coalesce(avg((y_true = y_pred)::INT) FILTER (y_true = class_label), 0) AS class_recall,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1,
        avg((y_true = y_pred)::INT) AS accuracy
    FROM classes JOIN used USING (task, model)
    GROUP BY task, model, class_label
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM used
    WHERE task = 'market' AND y_true IN (0, 1) AND NOT isnan(score)
    WINDOW rising AS (PARTITION BY model ORDER BY score)
), figures(task, model, metric, metric_value) AS (
    SELECT task, model, 'r2', 1 - avg((y_true - y_pred) ** 2) / nullif(var_pop(y_true), 0)
    FROM used WHERE task = 'performance' GROUP BY task, model
    UNION ALL SELECT task, model, 'accuracy', max(accuracy) FROM per_class GROUP BY task, model
    UNION ALL SELECT task, model, 'f1', sum(support * class_f1) / sum(support) FROM per_class GROUP BY task, model
    UNION ALL SELECT task, model, 'roc_auc',
        (sum(midrank * y_true) - sum(y_true) * (sum(y_true) + 1) / 2) / nullif(sum(y_true) * sum(1 - y_true), 0)
    FROM ranked GROUP BY task, model
)
SELECT *, row_number() OVER (PARTITION BY task, metric ORDER BY round(metric_value, 9) DESC, model)::INT AS place
FROM figures
WHERE metric_value IS NOT NULL
