SELECT column_name, value, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM contests) UNPIVOT (value FOR column_name IN (contest_type, sport, status))
GROUP BY ALL
