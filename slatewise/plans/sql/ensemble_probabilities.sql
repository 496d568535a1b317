WITH used AS (
    SELECT *, CASE model WHEN 'champion' THEN 3 WHEN 'challenger' THEN 2 WHEN 'legacy' THEN 1 END AS weight
    FROM model_predictions
    WHERE task IN ('risk', 'market') AND list_count(y_proba) = len(y_proba)
        AND NOT isnan(list_sum(y_proba)) AND weight IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task, case_id, model ORDER BY scored_at DESC, prediction_id DESC) = 1
), complete AS (
    SELECT * FROM used QUALIFY count(*) OVER (PARTITION BY task, case_id, len(y_proba)) = 3
)
SELECT task, case_id, (place - 1)::INT AS class_label, avg(share) AS equal_probability,
    sum(weight * share) / 6 AS weighted_probability
FROM complete, unnest(y_proba) WITH ORDINALITY AS classes(share, place)
GROUP BY ALL
