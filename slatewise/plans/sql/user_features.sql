WITH profiles AS (
    SELECT user_id, username, join_date, last_active, total_entries, total_contests,
        nullif(COLUMNS('win_rate|avg_entry_fee|total_wagered|total_won|net_profit|risk_score')::VARCHAR, 'nan')::DOUBLE
            AS '\0'
    FROM user_profiles
), entries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(total_score), NULL, total_score) AS total_score,
        if(isnan(payout), NULL, payout) AS payout
    )
    FROM user_entries
), scored AS (
    SELECT *, floor(date_diff('microsecond', join_date, TIMESTAMP '2025-01-01') / 86400e6)::INT AS account_age_days,
        total_entries / if(account_age_days = 0, 1, account_age_days) AS entries_per_day,
        (total_won - total_wagered) / nullif(total_wagered, 0) AS roi,
        CASE WHEN win_rate > 0.65 THEN 2 WHEN win_rate > 0.55 THEN 1 ELSE 0 END
            + CASE WHEN roi > 0.15 THEN 2 WHEN roi > 0.05 THEN 1 ELSE 0 END
            + if(total_wagered > quantile_cont(total_wagered, 0.9) OVER (), 2, 0)
            + if(entries_per_day > 10, 1, 0) AS computed_risk_score
    FROM profiles
), levelled AS (
    SELECT *, CASE
        WHEN computed_risk_score <= 0.33 * max(computed_risk_score) OVER () THEN 'low'
        WHEN computed_risk_score <= 0.66 * max(computed_risk_score) OVER () THEN 'medium'
        ELSE 'high'
    END AS risk_level
    FROM scored
), behavior AS (
    SELECT user_id, count(*) AS entry_count, avg(total_score) AS avg_score, stddev_samp(total_score) AS score_std,
        max(payout) AS max_payout, avg(payout) AS avg_payout,
        coalesce(1 - score_std / nullif(avg_score, 0), 1) AS score_consistency
    FROM entries
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, account_age_days,
    floor(date_diff('microsecond', last_active, TIMESTAMP '2025-01-01') / 86400e6)::INT AS days_since_active,
    entries_per_day, total_contests / if(account_age_days = 0, 1, account_age_days) AS contests_per_day,
    if(days_since_active > 30, 1, 0) AS is_dormant, roi, net_profit / nullif(total_wagered, 0) AS profit_margin,
    avg_entry_fee / nullif(total_wagered / if(total_entries = 0, 1, total_entries), 0) AS fee_to_wagered_ratio,
    CASE
        WHEN win_rate <= 0 THEN NULL WHEN win_rate <= 0.3 THEN 'low' WHEN win_rate <= 0.45 THEN 'below_avg'
        WHEN win_rate <= 0.55 THEN 'average' WHEN win_rate <= 0.7 THEN 'above_avg' WHEN win_rate <= 1 THEN 'high'
    END AS win_rate_tier,
    computed_risk_score, risk_level, avg_score, score_std, max_payout, avg_payout, score_consistency, entry_count
FROM levelled LEFT JOIN behavior USING (user_id)
