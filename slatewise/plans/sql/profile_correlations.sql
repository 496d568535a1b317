WITH measures(dataset, document) AS (
    SELECT 'players', to_json(m)
    FROM (SELECT * EXCLUDE (player_id, name, team, position, injury_status) FROM players) AS m
    UNION ALL
    SELECT 'contests', to_json(m)
    FROM (SELECT * EXCLUDE (contest_id, sport, contest_type, start_time, status) FROM contests) AS m
    UNION ALL
    SELECT 'user_entries', to_json(m)
    FROM (SELECT * EXCLUDE (entry_id, user_id, contest_id, lineup, entry_time) FROM user_entries) AS m
    UNION ALL
    SELECT 'market_odds', to_json(m)
    FROM (SELECT * EXCLUDE (event_id, sport, market_type, selection, timestamp) FROM market_odds) AS m
    UNION ALL
    SELECT 'user_profiles', to_json(m)
    FROM (SELECT * EXCLUDE (user_id, username, join_date, last_active, account_tier) FROM user_profiles) AS m
), cells AS MATERIALIZED (
    SELECT dataset, row_no, name, place, nullif((document ->> name)::DOUBLE, 'NaN') AS value
    FROM (SELECT *, row_number() OVER () AS row_no FROM measures),
        unnest(json_keys(document)) WITH ORDINALITY AS names(name, place)
), pairs AS (
    SELECT a.dataset, a.name AS column_1, b.name AS column_2, count(a.value + b.value) AS n_pairs,
        nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.place < b.place
    GROUP BY ALL
)
SELECT *, (abs(correlation) > 0.7) IS TRUE AS is_high FROM pairs
