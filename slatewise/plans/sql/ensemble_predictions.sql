WITH used AS (
    SELECT *, CASE model WHEN 'champion' THEN 3 WHEN 'challenger' THEN 2 WHEN 'legacy' THEN 1 END AS weight
    FROM model_predictions
    WHERE task = 'performance' AND NOT isnan(y_pred) AND weight IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task, case_id, model ORDER BY scored_at DESC, prediction_id DESC) = 1
)
SELECT case_id, avg(y_pred) AS equal_prediction, sum(weight * y_pred) / 6 AS weighted_prediction
FROM used
GROUP BY case_id
HAVING count(*) = 3
