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
), counted AS (
    SELECT dataset, column_name, if(isnan(cell), NULL, cell) AS value,
        count(if(isnan(cell), NULL, cell)) OVER (PARTITION BY dataset, column_name, cell) AS frequency
    FROM cells
), centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY dataset, column_name) AS deviation FROM counted
)
SELECT dataset, column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q25, median(value) AS median,
    quantile_cont(value, 0.75) AS q75, max(value) AS maximum, q75 - q25 AS iqr,
    first(value ORDER BY frequency DESC, value) AS mode_value, std / nullif(mean, 0) AS cv,
    if(n_values >= 3 AND minimum = maximum, 0, skewness(deviation)) AS skewness,
    if(n_values >= 4 AND minimum = maximum, 0, kurtosis(deviation)) AS kurtosis
FROM centred
GROUP BY dataset, column_name
