WITH earliest AS (
    SELECT model, case_id, scored_at::DATE AS scored_date, y_proba[2] AS q, y_true
    FROM model_predictions
    WHERE task = 'market' AND y_proba[2] BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY model, case_id ORDER BY scored_at, prediction_id) = 1
), quoted AS (
    SELECT *, if(closing_odds > 0, closing_odds / 100, -100 / closing_odds) AS payout, q * payout - (1 - q) AS worth,
        round(worth, 9) > 0.02 AS is_bet, (is_bet AND y_true IN (0, 1)) IS TRUE AS is_settled
    FROM earliest
    JOIN (SELECT DISTINCT case_id, closing_odds FROM case_features WHERE task = 'market' AND closing_odds != 0)
        USING (case_id)
), daily AS (
    SELECT model, scored_date, count(*) AS quotes, count(*) FILTER (is_bet) AS bets,
        count(*) FILTER (is_settled) AS settled, count(*) FILTER (is_settled AND y_true = 1) AS won,
        sum(if(is_settled, worth, 0)) AS expected_profit, sum(if(is_settled, if(y_true = 1, payout, -1), 0)) AS profit
    FROM quoted
    GROUP BY ALL
)
SELECT *, sum(profit) OVER so_far / nullif(sum(settled) OVER so_far, 0) AS running_roi
FROM daily
WINDOW so_far AS (PARTITION BY model ORDER BY scored_date)
