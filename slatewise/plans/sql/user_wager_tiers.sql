WITH entries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(total_score), NULL, total_score) AS total_score,
        if(isnan(payout), NULL, payout) AS payout
    )
    FROM user_entries
), fees AS (
    SELECT contest_id, max(if(isnan(entry_fee), NULL, entry_fee)) AS fee FROM contests GROUP BY contest_id
), counted AS (
    SELECT * FROM entries JOIN fees USING (contest_id) WHERE payout IS NOT NULL AND fee >= 0
)
SELECT user_id, count(entry_id) AS entries, round(coalesce(sum(fee), 0), 2) AS wagered,
    round(coalesce(sum(payout), 0), 2) AS won, (won - wagered) / nullif(wagered, 0) AS roi,
    CASE
        WHEN wagered > 50000 THEN 'platinum' WHEN wagered > 10000 THEN 'gold' WHEN wagered > 1000 THEN 'silver'
        ELSE 'bronze'
    END AS wager_tier
FROM user_profiles LEFT JOIN counted USING (user_id)
GROUP BY user_id
