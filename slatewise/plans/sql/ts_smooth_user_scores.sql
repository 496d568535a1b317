WITH RECURSIVE entries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(total_score), NULL, total_score) AS total_score,
        if(isnan(payout), NULL, payout) AS payout
    )
    FROM user_entries
), series AS MATERIALIZED (
    SELECT user_id, entry_id, total_score,
        row_number() OVER (PARTITION BY user_id ORDER BY entry_time, entry_id) AS place
    FROM entries
    WHERE user_id IS NOT NULL AND entry_time IS NOT NULL AND total_score IS NOT NULL
), steps AS (
    SELECT *, total_score AS smoothed FROM series WHERE place = 1
    UNION ALL
    SELECT series.*, 0.3 * series.total_score + 0.7 * steps.smoothed
    FROM steps JOIN series ON series.user_id = steps.user_id AND series.place = steps.place + 1
)
SELECT entry_id, user_id, total_score, smoothed FROM steps
