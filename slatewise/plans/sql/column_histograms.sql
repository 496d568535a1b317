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
), binned AS (
    SELECT dataset, column_name, min(cell) OVER same_column AS column_min, max(cell) OVER same_column AS column_max,
        if(column_min = column_max, 0, least(29, floor(30 * (cell - column_min) / (column_max - column_min) + 1e-9)))
            AS bin
    FROM cells
    WHERE NOT isnan(cell)
    WINDOW same_column AS (PARTITION BY dataset, column_name)
), grid AS (
    SELECT *, unnest(range(if(column_min = column_max, 1, 30)))::INT AS bin_no
    FROM (SELECT *, count(*) AS n FROM binned GROUP BY ALL)
)
SELECT dataset, column_name, bin_no, column_min, column_max, sum(if(bin = bin_no, n, 0))::BIGINT AS n_values
FROM grid
GROUP BY ALL
