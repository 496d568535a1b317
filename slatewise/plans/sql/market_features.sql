WITH markets AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(opening_line), NULL, opening_line) AS opening_line,
        if(isnan(closing_line), NULL, closing_line) AS closing_line
    )
    FROM market_odds
)
SELECT event_id, closing_line - opening_line AS line_movement,
    line_movement / nullif(abs(opening_line), 0) AS line_movement_pct,
    sign(line_movement)::INT AS line_moved_direction,
    if(abs(line_movement_pct) > 0.05, 1, 0) AS significant_move,
    if(closing_odds > 0, 100, abs(closing_odds)) / (abs(closing_odds) + 100) AS implied_probability,
    if(opening_odds > 0, 100, abs(opening_odds)) / (abs(opening_odds) + 100) AS opening_implied_prob,
    implied_probability * if(closing_odds > 0, closing_odds / 100, 100 / nullif(abs(closing_odds), 0))
        - (1 - implied_probability) AS expected_value,
    if(expected_value > 1e-12, 1, 0) AS ev_positive,
    opening_implied_prob - implied_probability AS clv,
    clv / nullif(opening_implied_prob, 0) AS clv_pct,
    if(clv > 0, 1, 0) AS beat_closing_line,
    if(implied_probability > 0.5 AND result = 1 OR implied_probability <= 0.5 AND result = 0, 1, 0)
        AS prediction_correct,
    abs(implied_probability - result) AS calibration_error
FROM markets
