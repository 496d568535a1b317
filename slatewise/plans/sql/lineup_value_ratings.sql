WITH lineups AS (
    SELECT DISTINCT entry_id, json_extract(try_cast(lineup AS JSON), '$[*]') AS picks FROM user_entries
), picked AS (
    SELECT entry_id, unnest(picks)::BIGINT AS player_id
    FROM lineups
    WHERE len(picks) = 8
        AND list_unique(list_filter(picks, lambda pick: json_type(pick) IN ('BIGINT', 'UBIGINT'))) = 8
), totals AS (
    SELECT entry_id, count(salary + if(isnan(fantasy_points), NULL, fantasy_points)) = 8 AS is_rated,
        if(is_rated, sum(salary), NULL)::BIGINT AS total_salary,
        if(is_rated, sum(fantasy_points), NULL) AS projected_points
    FROM picked LEFT JOIN (SELECT DISTINCT * FROM players) USING (player_id)
    GROUP BY entry_id
)
SELECT entry_id, CASE WHEN is_rated THEN 'rated' WHEN NOT is_rated THEN 'incomplete' ELSE 'invalid' END AS outcome,
    total_salary, projected_points,
    if(total_salary <= 0, 0, projected_points / (total_salary / 1000)) AS value_per_1k,
    CASE
        WHEN round(value_per_1k, 9) > 5 THEN 'Excellent' WHEN round(value_per_1k, 9) > 3 THEN 'Good'
        WHEN is_rated THEN 'Fair'
    END AS value_rating
FROM lineups LEFT JOIN totals USING (entry_id)
