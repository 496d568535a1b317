WITH entries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(total_score), NULL, total_score) AS total_score,
        if(isnan(payout), NULL, payout) AS payout
    )
    FROM user_entries
), series AS (
    SELECT user_id, min(entry_time) AS first_time, max(entry_time) AS last_time,
        list(total_score ORDER BY entry_time, entry_id) FILTER (total_score IS NOT NULL) AS scores
    FROM entries
    WHERE user_id IS NOT NULL AND entry_time IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, len(scores) AS n_observations, first_time, last_time, list_avg(scores) AS mean,
    list_min(scores) AS minimum, list_max(scores) AS maximum,
    if(scores[-1] > scores[1], 'upward', 'downward') AS trend_direction,
    if(mean = 0, 0, list_stddev_samp(scores) / mean) AS volatility
FROM series
WHERE len(scores) > 0
