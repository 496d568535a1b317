WITH sent AS (
    SELECT DISTINCT request_id, try_cast(body AS JSON) AS body FROM api_requests WHERE route = '/market/evaluate'
), bets AS (
    SELECT request_id, try_cast((body -> 'odds')::VARCHAR AS DOUBLE) AS odds,
        try_cast((body -> 'estimated_probability')::VARCHAR AS DOUBLE) AS q,
        coalesce(body ->> 'market_type', 'moneyline') AS market_type,
        if(odds > 0, odds / 100, 100 / abs(odds)) AS payout
    FROM sent
    WHERE odds <> 0 AND q BETWEEN 0 AND 1
), points AS (
    SELECT *, greatest(0.01, q - 0.2) AS low, least(0.99, q + 0.2) AS high, unnest(range(50))::INT AS point_no FROM bets
)
SELECT request_id, point_no, low + (high - low) * point_no / 49 AS probability,
    if(abs(probability * payout - (1 - probability)) < 1e-9, 0, probability * payout - (1 - probability))
        AS expected_value
FROM points
