WITH used AS (
    SELECT *, y_proba[2] AS score
    FROM model_predictions
    WHERE task = 'market' AND y_true IN (0, 1) AND NOT isnan(score)
), tried AS (
    SELECT *, unnest(range(100))::INT AS threshold_no FROM used
)
SELECT model, threshold_no, threshold_no / 99 AS threshold,
    count(*) FILTER (y_true = 0 AND score < threshold_no / 99) AS tn,
    count(*) FILTER (y_true = 0 AND score >= threshold_no / 99) AS fp,
    count(*) FILTER (y_true = 1 AND score < threshold_no / 99) AS fn,
    count(*) FILTER (y_true = 1 AND score >= threshold_no / 99) AS tp,
    (tn - fp - fn) / count(*) AS profit
FROM tried
GROUP BY model, threshold_no
