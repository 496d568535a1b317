WITH entries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(total_score), NULL, total_score) AS total_score,
        if(isnan(payout), NULL, payout) AS payout
    )
    FROM user_entries
), series AS (
    SELECT user_id, entry_id, total_score,
        row_number() OVER (PARTITION BY user_id ORDER BY entry_time, entry_id) AS place
    FROM entries
    WHERE user_id IS NOT NULL AND entry_time IS NOT NULL AND total_score IS NOT NULL
), lags AS (
    SELECT user_id, count(*) AS n, avg(total_score) AS mean, var_pop(total_score) AS variance,
        unnest(range(least(20, count(*) // 2) + 1))::INT AS lag_no
    FROM series
    GROUP BY user_id
), shifted AS (
    SELECT *, place + lag_no AS later_place FROM lags JOIN series USING (user_id)
), measured AS (
    SELECT a.user_id, lag_no, n,
        avg((a.total_score - mean) * (b.total_score - mean) / nullif(variance, 0)) AS correlation
    FROM shifted AS a JOIN series AS b ON a.user_id = b.user_id AND a.later_place = b.place
    GROUP BY ALL
)
SELECT user_id, lag_no, CASE WHEN lag_no = 0 THEN 1 WHEN abs(correlation) >= 1e-9 THEN correlation ELSE 0 END AS acf,
    1.96 / sqrt(n) AS confidence_band
FROM measured
