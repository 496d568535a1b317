WITH entries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(total_score), NULL, total_score) AS total_score,
        if(isnan(payout), NULL, payout) AS payout
    )
    FROM user_entries
)
SELECT user_id, count(*) AS entry_count, avg(total_score) AS avg_score, stddev_samp(total_score) AS score_std,
    max(payout) AS max_payout, avg(payout) AS avg_payout,
    coalesce(1 - score_std / nullif(avg_score, 0), 1) AS score_consistency
FROM entries
WHERE user_id IS NOT NULL
GROUP BY user_id
