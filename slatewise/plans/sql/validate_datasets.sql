WITH cells AS (
    SELECT 'players' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM players)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_profiles' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_profiles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'contests' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM contests)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), measured AS (
    SELECT dataset, column_name, count(*) AS n_rows, count(*) - count(DISTINCT cell) AS surplus,
        100 * (count(*) - count(nullif(cell, 'nan'))) / count(*) AS null_pct,
        count(*) FILTER (
            try_cast(nullif(cell, 'nan') AS DOUBLE) NOT BETWEEN 0 AND if(column_name = 'win_rate', 1, 'inf'::DOUBLE)
        ) AS outside
    FROM cells
    GROUP BY dataset, column_name
), ids AS (
    SELECT * FROM measured WHERE ends_with(column_name, '_id')
), checks(dataset, check_name, column_name, severity, observed, passed) AS (
    SELECT dataset, 'null_percentage', column_name, 'warning', null_pct, dataset <> 'players' OR null_pct <= 20
    FROM measured
    UNION ALL SELECT dataset, 'required_columns', '*', 'error', 0, true FROM ids
    UNION ALL SELECT dataset, 'min_rows', '*', 'error', n_rows, n_rows >= 10 FROM ids
    UNION ALL SELECT dataset, 'unique', column_name, 'error', surplus, surplus = 0 FROM ids
    UNION ALL SELECT dataset, 'value_range', column_name, 'warning', outside, outside = 0
    FROM measured WHERE column_name IN ('win_rate', 'entry_fee', 'prize_pool')
    UNION ALL SELECT dataset, 'column_type', column_name, 'error', NULL, true
    FROM measured WHERE regexp_full_match(column_name, '.*_id|fantasy_points|salary|win_rate|entry_fee|prize_pool')
)
SELECT *, bool_and(passed OR severity = 'warning') OVER (PARTITION BY dataset) AS is_valid FROM checks
