WITH still_open AS (
    SELECT DISTINCT * FROM alert_log AS alert
    WHERE action = 'trigger' AND NOT EXISTS (
        FROM alert_log AS later
        WHERE later.monitor_id = alert.monitor_id AND (later.logged_at, later.log_id) > (alert.logged_at, alert.log_id)
            AND (later.action = 'clear' OR later.action = 'acknowledge' AND later.alert_id = alert.alert_id)
    )
)
SELECT log_id, monitor_id, alert_id, logged_at, level, source, message, details FROM still_open
