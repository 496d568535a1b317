WITH all_rows(dataset, numeric_columns, categorical_columns, datetime_columns, cells) AS (
    SELECT 'players', 12, 4, 0, list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM players)
    UNION ALL
    SELECT 'contests', 5, 3, 1, list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM contests)
    UNION ALL
    SELECT 'user_entries', 6, 1, 1, list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM user_entries)
    UNION ALL
    SELECT 'market_odds', 6, 3, 1, list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM market_odds)
    UNION ALL
    SELECT 'user_profiles', 9, 2, 2, list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM user_profiles)
), counted AS (
    SELECT *, list_transform(cells, lambda cell: nullif(cell, 'nan')) AS known, len(known) - list_count(known) AS gaps
    FROM all_rows
)
SELECT dataset, count(*) AS n_rows, max(len(cells))::INT AS n_columns, numeric_columns, categorical_columns,
    datetime_columns, sum(gaps)::BIGINT AS missing_cells, 100 * sum(gaps) / sum(len(cells)) AS missing_pct,
    count(*) FILTER (gaps = 0) AS complete_rows, 100 * complete_rows / count(*) AS complete_row_pct,
    count(*) - count(DISTINCT known) AS duplicate_rows
FROM counted
GROUP BY dataset, numeric_columns, categorical_columns, datetime_columns
