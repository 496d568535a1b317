WITH cells AS (
    FROM (
        SELECT user_id,
            nullif(COLUMNS('total_.*|win_rate|avg_entry_fee|net_profit|risk_score')::VARCHAR, 'nan')::DOUBLE
                AS '\0'
        FROM user_profiles
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (user_id))))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS frequency FROM cells
), fills AS (
    SELECT column_name, unnest(['median', 'mean', 'most_frequent', 'constant']) AS strategy,
        unnest([median(value), avg(value), first(value ORDER BY frequency DESC, value), 0]) AS fill
    FROM counted
    GROUP BY column_name
    HAVING 2 * count(value) >= count(*)
)
SELECT user_id, strategy,
    max(coalesce(value, fill)) FILTER (column_name = 'total_entries') AS total_entries,
    max(coalesce(value, fill)) FILTER (column_name = 'total_contests') AS total_contests,
    max(coalesce(value, fill)) FILTER (column_name = 'win_rate') AS win_rate,
    max(coalesce(value, fill)) FILTER (column_name = 'avg_entry_fee') AS avg_entry_fee,
    max(coalesce(value, fill)) FILTER (column_name = 'total_wagered') AS total_wagered,
    max(coalesce(value, fill)) FILTER (column_name = 'total_won') AS total_won,
    max(coalesce(value, fill)) FILTER (column_name = 'net_profit') AS net_profit,
    max(coalesce(value, fill)) FILTER (column_name = 'risk_score') AS risk_score
FROM cells JOIN fills USING (column_name)
GROUP BY ALL
