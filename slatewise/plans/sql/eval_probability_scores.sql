WITH used AS (
    SELECT *, y_proba[2] AS score
    FROM model_predictions
    WHERE task = 'market' AND y_true IN (0, 1) AND NOT isnan(score)
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM used
    WINDOW rising AS (PARTITION BY model ORDER BY score)
)
SELECT model, count(*) AS n_rows,
    (sum(midrank * y_true) - sum(y_true) * (sum(y_true) + 1) / 2) / nullif(sum(y_true) * sum(1 - y_true), 0)
        AS roc_auc,
    avg(-ln(greatest(if(y_true = 1, score, 1 - score), 1e-15))) AS log_loss, avg((score - y_true) ** 2) AS brier_score
FROM ranked
GROUP BY model
