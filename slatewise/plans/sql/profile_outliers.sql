WITH cells AS (
    SELECT 'players' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (player_id, name, team, position, injury_status))::DOUBLE FROM players)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'contests' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (contest_id, sport, contest_type, start_time, status))::DOUBLE FROM contests)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_entries' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (entry_id, user_id, contest_id, lineup, entry_time))::DOUBLE FROM user_entries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'market_odds' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (event_id, sport, market_type, selection, timestamp))::DOUBLE FROM market_odds)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_profiles' AS dataset, *
    FROM (
        SELECT COLUMNS(* EXCLUDE (user_id, username, join_date, last_active, account_tier))::DOUBLE FROM user_profiles
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), fenced AS (
    SELECT *, quantile_cont(cell, [0.25, 0.75]) OVER (PARTITION BY dataset, column_name) AS q,
        round(q[1] - 1.5 * (q[2] - q[1]), 9) AS lower_bound, round(q[2] + 1.5 * (q[2] - q[1]), 9) AS upper_bound
    FROM cells
    WHERE NOT isnan(cell)
)
SELECT dataset, column_name, lower_bound, upper_bound,
    count(*) FILTER (cell < lower_bound OR cell > upper_bound) AS n_outliers,
    100 * n_outliers / count(*) AS pct_outliers
FROM fenced
GROUP BY dataset, column_name, lower_bound, upper_bound
HAVING n_outliers > 0
