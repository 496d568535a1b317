SELECT DISTINCT log_id, if(level IN ('info', 'warning', 'critical'), level, 'unrouted') AS destination,
    monitor_id, alert_id, logged_at, source, message, details
FROM alert_log
WHERE action = 'trigger'
