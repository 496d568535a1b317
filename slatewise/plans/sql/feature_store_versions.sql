WITH entries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(total_score), NULL, total_score) AS total_score,
        if(isnan(payout), NULL, payout) AS payout
    )
    FROM user_entries
), versions(version_no, cutoff) AS (
    VALUES (1, DATE '2024-04-01'), (2, DATE '2024-07-01'), (3, DATE '2024-10-01'), (4, DATE '2025-01-01')
)
SELECT 'user_behavior' AS name, version_no, user_id, count(*) AS entry_count, avg(total_score) AS avg_score,
    max(payout) AS max_payout, version_no = 4 AS is_latest
FROM entries JOIN versions ON entry_time < cutoff
WHERE user_id IS NOT NULL
GROUP BY version_no, user_id
