WITH used AS (
    SELECT *
    FROM model_predictions
    WHERE task IN ('risk', 'market') AND y_true IN (0, 1, 2) AND y_pred IN (0, 1, 2)
), classes AS (
    SELECT DISTINCT task, model, unnest([y_true, y_pred])::INT AS class_label FROM used
), per_class AS (
    SELECT task, model, class_label, count(*) FILTER (y_true = class_label) AS support,
        coalesce(avg((y_true = y_pred)::INT) FILTER (y_pred = class_label), 0) AS class_precision,
        coalesce(avg((y_true = y_pred)::INT) FILTER (y_true = class_label), 0) AS class_recall,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1,
        avg((y_true = y_pred)::INT) AS accuracy
    FROM classes JOIN used USING (task, model)
    GROUP BY task, model, class_label
)
SELECT *,
    avg(class_precision) OVER same_model AS macro_precision,
    avg(class_recall) OVER same_model AS macro_recall,
    avg(class_f1) OVER same_model AS macro_f1,
    sum(support * class_precision) OVER same_model / sum(support) OVER same_model AS weighted_precision,
    sum(support * class_recall) OVER same_model / sum(support) OVER same_model AS weighted_recall,
    sum(support * class_f1) OVER same_model / sum(support) OVER same_model AS weighted_f1
FROM per_class
WINDOW same_model AS (PARTITION BY task, model)
