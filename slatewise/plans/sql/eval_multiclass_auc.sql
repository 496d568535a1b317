WITH used AS (
    SELECT *, unnest([0, 1, 2]) AS class_label, unnest(y_proba) AS score
    FROM model_predictions
    WHERE task = 'risk' AND y_true IN (0, 1, 2) AND len(y_proba) = 3
        AND NOT isnan(y_proba[1] + y_proba[2] + y_proba[3])
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM (SELECT *, (y_true = class_label)::INT AS hit FROM used)
    WINDOW rising AS (PARTITION BY model, class_label ORDER BY score)
), per_class AS (
    SELECT model, class_label, sum(hit)::BIGINT AS support,
        (sum(midrank * hit) - sum(hit) * (sum(hit) + 1) / 2) / nullif(sum(hit) * sum(1 - hit), 0) AS class_auc
    FROM ranked
    GROUP BY ALL
)
SELECT *, sum(support * class_auc) OVER (PARTITION BY model) / sum(support) OVER (PARTITION BY model) AS weighted_auc
FROM per_class
WHERE support > 0
