WITH profiles AS (
    SELECT user_id, username, join_date, last_active, total_entries, total_contests,
        nullif(COLUMNS('win_rate|avg_entry_fee|total_wagered|total_won|net_profit|risk_score')::VARCHAR, 'nan')::DOUBLE
            AS '\0'
    FROM user_profiles
), flagged AS (
    SELECT user_id, username, win_rate, total_wagered, net_profit,
        (abs(total_entries - avg(total_entries) OVER ()) / nullif(stddev_samp(total_entries) OVER (), 0) > 3)
            IS TRUE AS total_entries_anomaly,
        (abs(total_contests - avg(total_contests) OVER ()) / nullif(stddev_samp(total_contests) OVER (), 0) > 3)
            IS TRUE AS total_contests_anomaly,
        (abs(win_rate - avg(win_rate) OVER ()) / nullif(stddev_samp(win_rate) OVER (), 0) > 3)
            IS TRUE AS win_rate_anomaly,
        (abs(avg_entry_fee - avg(avg_entry_fee) OVER ()) / nullif(stddev_samp(avg_entry_fee) OVER (), 0) > 3)
            IS TRUE AS avg_entry_fee_anomaly,
        (abs(total_wagered - avg(total_wagered) OVER ()) / nullif(stddev_samp(total_wagered) OVER (), 0) > 3)
            IS TRUE AS total_wagered_anomaly
    FROM profiles
)
SELECT *, total_entries_anomaly::INT + total_contests_anomaly::INT + win_rate_anomaly::INT + avg_entry_fee_anomaly::INT
    + total_wagered_anomaly::INT AS total_anomaly_flags
FROM flagged
WHERE total_anomaly_flags > 0
