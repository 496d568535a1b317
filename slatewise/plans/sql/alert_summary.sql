WITH uncleared AS (
    SELECT DISTINCT * FROM alert_log AS alert
    WHERE action = 'trigger' AND NOT EXISTS (
        FROM alert_log AS later
        WHERE later.monitor_id = alert.monitor_id AND (later.logged_at, later.log_id) > (alert.logged_at, alert.log_id)
            AND later.action = 'clear'
    )
), slots AS (
    SELECT DISTINCT monitor_id, unnest(['info', 'warning', 'critical']) AS level FROM alert_log
)
SELECT monitor_id, level, count(log_id) AS alerts
FROM slots LEFT JOIN uncleared USING (monitor_id, level)
GROUP BY ALL
