SELECT DISTINCT column_name, value FROM players UNPIVOT (value FOR column_name IN (position, team)) ORDER BY ALL
