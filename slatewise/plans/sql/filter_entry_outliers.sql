WITH entries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(total_score), NULL, total_score) AS total_score,
        if(isnan(payout), NULL, payout) AS payout
    )
    FROM user_entries
)
SELECT entry_id, user_id, contest_id, total_score, payout, rank
FROM entries
QUALIFY total_score + payout + rank IS NOT NULL
    AND coalesce(abs(total_score - avg(total_score) OVER ()) / nullif(stddev_samp(total_score) OVER (), 0), 0) < 1.5
    AND coalesce(abs(payout - avg(payout) OVER ()) / nullif(stddev_samp(payout) OVER (), 0), 0) < 1.5
    AND coalesce(abs(rank - avg(rank) OVER ()) / nullif(stddev_samp(rank) OVER (), 0), 0) < 1.5
