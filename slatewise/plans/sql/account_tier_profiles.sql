WITH cells AS (
    SELECT account_tier, feature, if(NOT isnan(cell), cell, 0) AS value
    FROM (
        SELECT account_tier, COLUMNS('total_.*|win_rate|avg_entry_fee|net_profit|risk_score')::DOUBLE FROM user_profiles
    )
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (account_tier))))
)
SELECT account_tier, feature, count(*) AS size, avg(value) AS mean, stddev_samp(value) AS std
FROM cells
WHERE account_tier IS NOT NULL
GROUP BY ALL
