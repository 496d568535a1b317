WITH daily AS (
    SELECT sport, market_type, "timestamp"::DATE AS market_date, count(DISTINCT event_id) AS markets
    FROM market_odds
    WHERE sport IS NOT NULL AND market_type IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
), trended AS (
    SELECT *, if(count(*) OVER (PARTITION BY sport, market_type) > 21, 7, 3) AS period,
        row_number() OVER series % period AS phase,
        if(
            period = 7,
            list(markets) OVER (series ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING),
            list(markets) OVER (series ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
        ) AS around,
        if(len(around) = period, list_avg(around), NULL) AS trend
    FROM daily
    WINDOW series AS (PARTITION BY sport, market_type ORDER BY market_date)
), seasoned AS (
    SELECT *, coalesce(avg(markets - trend) OVER (PARTITION BY sport, market_type, phase), 0) AS season FROM trended
)
SELECT sport, market_type, market_date, markets, trend, if(abs(season) < 1e-9, 0, season) AS seasonal,
    if(abs(markets - trend - season) < 1e-9, 0, markets - trend - season) AS residual
FROM seasoned
