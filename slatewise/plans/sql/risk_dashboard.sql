WITH profiles AS (
    SELECT user_id, username, join_date, last_active, total_entries, total_contests,
        nullif(COLUMNS('win_rate|avg_entry_fee|total_wagered|total_won|net_profit|risk_score')::VARCHAR, 'nan')::DOUBLE
            AS '\0'
    FROM user_profiles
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
)
SELECT coalesce(risk_level, 'all') AS risk_level, count(*) AS users,
    count(*) / (SELECT count(*) FROM profiles) AS user_share, avg(win_rate) AS avg_win_rate, avg(roi) AS avg_roi
FROM levelled
GROUP BY ROLLUP (levelled.risk_level)
