WITH markets AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(opening_line), NULL, opening_line) AS opening_line,
        if(isnan(closing_line), NULL, closing_line) AS closing_line
    )
    FROM market_odds
), priced AS (
    SELECT *, if(closing_odds > 0, 100, abs(closing_odds)) / (abs(closing_odds) + 100) AS p,
        if(opening_odds > 0, 100, abs(opening_odds)) / (abs(opening_odds) + 100) AS opening_p,
        unnest(['all', 'type']) AS scope, unnest(['all', coalesce(market_type, 'unknown')]) AS shown_type
    FROM markets
)
SELECT scope, shown_type AS market_type, count(*) AS markets,
    avg(if(opening_p > p, 1, 0)) AS beat_closing_share,
    avg(if(abs(closing_line - opening_line) / nullif(abs(opening_line), 0) > 0.05, 1, 0)) AS significant_move_share,
    avg(if(p > 0.5 AND result = 1 OR p <= 0.5 AND result = 0, 1, 0)) AS accuracy,
    0::DOUBLE AS positive_ev_share, avg(abs(p - result)) AS mean_calibration_error, avg(result) AS win_rate
FROM priced
GROUP BY scope, shown_type
