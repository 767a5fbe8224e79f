SELECT date_trunc('hour', updated_at) AS hour_start, order_status,
       count(*) FILTER (exported_at <= updated_at + INTERVAL 24 HOURS) AS timely_updates,
       count(*) FILTER (exported_at > updated_at + INTERVAL 24 HOURS) AS overdue_updates
FROM (SELECT DISTINCT * FROM order_updates) GROUP BY ALL
