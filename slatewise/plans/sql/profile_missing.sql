WITH cells AS (
    SELECT 'players' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM players)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'contests' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM contests)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_entries' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_entries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'market_odds' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM market_odds)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_profiles' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_profiles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT dataset, column_name, count(*) - count(nullif(cell, 'nan')) AS n_missing,
        100 * n_missing / count(*) AS missing_pct
    FROM cells
    GROUP BY dataset, column_name
)
SELECT *, sum(n_missing) OVER (PARTITION BY dataset)::BIGINT AS dataset_missing FROM counted WHERE n_missing > 0
