WITH entries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(total_score), NULL, total_score) AS total_score,
        if(isnan(payout), NULL, payout) AS payout
    )
    FROM user_entries
)
SELECT entry_id,
    (total_score - avg(total_score) OVER ()) / coalesce(nullif(stddev_pop(total_score) OVER (), 0), 1)
        AS total_score_standard,
    (total_score - min(total_score) OVER ())
        / coalesce(nullif(max(total_score) OVER () - min(total_score) OVER (), 0), 1)
        AS total_score_minmax,
    (payout - avg(payout) OVER ()) / coalesce(nullif(stddev_pop(payout) OVER (), 0), 1)
        AS payout_standard,
    (payout - min(payout) OVER ()) / coalesce(nullif(max(payout) OVER () - min(payout) OVER (), 0), 1)
        AS payout_minmax,
    (rank - avg(rank) OVER ()) / coalesce(nullif(stddev_pop(rank) OVER (), 0), 1)
        AS rank_standard,
    (rank - min(rank) OVER ()) / coalesce(nullif(max(rank) OVER () - min(rank) OVER (), 0), 1)
        AS rank_minmax
FROM entries
