WITH cells AS (
    SELECT 'players' AS dataset, *
    FROM (SELECT name, team, position, injury_status FROM players)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'contests' AS dataset, *
    FROM (SELECT sport, contest_type, status FROM contests)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_entries' AS dataset, *
    FROM (SELECT lineup FROM user_entries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'market_odds' AS dataset, *
    FROM (SELECT sport, market_type, selection FROM market_odds)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_profiles' AS dataset, *
    FROM (SELECT username, account_tier FROM user_profiles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT dataset, column_name, cell AS top_value, count(cell) AS n_rows, count(*) - count(cell) AS n_null
    FROM cells
    GROUP BY ALL
)
SELECT dataset, column_name, row_number() OVER (same_column ORDER BY n_rows DESC, top_value)::INT AS place,
    top_value, n_rows, count(top_value) OVER same_column AS n_unique,
    (sum(n_null) OVER same_column)::BIGINT AS null_count
FROM counted
WINDOW same_column AS (PARTITION BY dataset, column_name)
QUALIFY place = 1 OR place <= 10 AND top_value IS NOT NULL
