SELECT *, count(*) OVER submission AS copies
FROM user_entries
WINDOW submission AS (PARTITION BY user_id, contest_id, lineup)
QUALIFY row_number() OVER (submission ORDER BY entry_id) = 1
