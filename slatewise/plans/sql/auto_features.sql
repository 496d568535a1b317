WITH profiles AS (
    SELECT user_id, username, join_date, last_active, total_entries, total_contests,
        nullif(COLUMNS('win_rate|avg_entry_fee|total_wagered|total_won|net_profit|risk_score')::VARCHAR, 'nan')::DOUBLE
            AS '\0'
    FROM user_profiles
)
SELECT user_id,
    year(join_date)::INT AS join_date_year, month(join_date)::INT AS join_date_month,
    (isodow(join_date) - 1)::INT AS join_date_dayofweek, hour(join_date)::INT AS join_date_hour,
    if(isodow(join_date) > 5, 1, 0) AS join_date_is_weekend,
    year(last_active)::INT AS last_active_year, month(last_active)::INT AS last_active_month,
    (isodow(last_active) - 1)::INT AS last_active_dayofweek, hour(last_active)::INT AS last_active_hour,
    if(isodow(last_active) > 5, 1, 0) AS last_active_is_weekend,
    total_entries / nullif(total_contests, 0) AS total_entries_to_total_contests_ratio,
    total_entries / nullif(win_rate, 0) AS total_entries_to_win_rate_ratio,
    total_entries / nullif(avg_entry_fee, 0) AS total_entries_to_avg_entry_fee_ratio,
    total_entries / nullif(total_wagered, 0) AS total_entries_to_total_wagered_ratio,
    total_contests / nullif(win_rate, 0) AS total_contests_to_win_rate_ratio,
    total_contests / nullif(avg_entry_fee, 0) AS total_contests_to_avg_entry_fee_ratio,
    total_contests / nullif(total_wagered, 0) AS total_contests_to_total_wagered_ratio,
    win_rate / nullif(avg_entry_fee, 0) AS win_rate_to_avg_entry_fee_ratio,
    win_rate / nullif(total_wagered, 0) AS win_rate_to_total_wagered_ratio,
    avg_entry_fee / nullif(total_wagered, 0) AS avg_entry_fee_to_total_wagered_ratio,
    (total_entries - avg(total_entries) OVER ()) / nullif(stddev_samp(total_entries) OVER (), 0)
        AS total_entries_zscore,
    if(total_entries IS NULL, NULL, rank() OVER (ORDER BY total_entries) + count(*) OVER (ORDER BY total_entries))
        / 2 / count(total_entries) OVER () AS total_entries_pct_rank,
    (total_contests - avg(total_contests) OVER ()) / nullif(stddev_samp(total_contests) OVER (), 0)
        AS total_contests_zscore,
    if(total_contests IS NULL, NULL, rank() OVER (ORDER BY total_contests) + count(*) OVER (ORDER BY total_contests))
        / 2 / count(total_contests) OVER () AS total_contests_pct_rank,
    (win_rate - avg(win_rate) OVER ()) / nullif(stddev_samp(win_rate) OVER (), 0)
        AS win_rate_zscore,
    if(win_rate IS NULL, NULL, rank() OVER (ORDER BY win_rate) + count(*) OVER (ORDER BY win_rate))
        / 2 / count(win_rate) OVER () AS win_rate_pct_rank,
    (avg_entry_fee - avg(avg_entry_fee) OVER ()) / nullif(stddev_samp(avg_entry_fee) OVER (), 0)
        AS avg_entry_fee_zscore,
    if(avg_entry_fee IS NULL, NULL, rank() OVER (ORDER BY avg_entry_fee) + count(*) OVER (ORDER BY avg_entry_fee))
        / 2 / count(avg_entry_fee) OVER () AS avg_entry_fee_pct_rank,
    (total_wagered - avg(total_wagered) OVER ()) / nullif(stddev_samp(total_wagered) OVER (), 0)
        AS total_wagered_zscore,
    if(total_wagered IS NULL, NULL, rank() OVER (ORDER BY total_wagered) + count(*) OVER (ORDER BY total_wagered))
        / 2 / count(total_wagered) OVER () AS total_wagered_pct_rank
FROM profiles
