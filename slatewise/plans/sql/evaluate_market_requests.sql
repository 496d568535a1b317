WITH sent AS (
    SELECT DISTINCT request_id, try_cast(body AS JSON) AS body FROM api_requests WHERE route = '/market/evaluate'
), bets AS (
    SELECT request_id, try_cast((body -> 'odds')::VARCHAR AS DOUBLE) AS odds,
        try_cast((body -> 'estimated_probability')::VARCHAR AS DOUBLE) AS q,
        coalesce(body ->> 'market_type', 'moneyline') AS market_type,
        if(odds > 0, odds / 100, 100 / abs(odds)) AS payout
    FROM sent
    WHERE odds <> 0 AND q BETWEEN 0 AND 1
)
SELECT request_id, odds, q AS estimated_probability, market_type,
    if(odds > 0, 100, abs(odds)) / (abs(odds) + 100) AS implied_probability,
    q * payout - (1 - q) AS expected_value,
    q - implied_probability AS edge,
    CASE WHEN expected_value > 0.02 THEN 'Bet' WHEN expected_value > 0 THEN 'Marginal' ELSE 'Pass' END AS recommendation
FROM bets
