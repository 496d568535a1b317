WITH used AS (
    SELECT *, y_proba[2] AS score
    FROM model_predictions
    WHERE task = 'market' AND y_true IN (0, 1) AND NOT isnan(score)
)
SELECT DISTINCT model, dense_rank() OVER falling AS point_no, score AS threshold,
    sum(1 - y_true) OVER falling / nullif(sum(1 - y_true) OVER same_model, 0) AS fpr,
    sum(y_true) OVER falling / nullif(sum(y_true) OVER same_model, 0) AS tpr
FROM used
WINDOW same_model AS (PARTITION BY model), falling AS (PARTITION BY model ORDER BY score DESC)
UNION
SELECT model, 0, NULL, 0, 0 FROM used
