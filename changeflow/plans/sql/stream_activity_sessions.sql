-- Each customer's runs of events that lie at most 30 minutes apart.
WITH actions AS (
    SELECT DISTINCT id, customer_id, activity_type, activity_timestamp FROM bronze_activity_log
    WHERE cdc_operation = 'INSERT' AND id IS NOT NULL AND customer_id IS NOT NULL AND activity_timestamp IS NOT NULL
),
marked AS (
    SELECT *, lag(activity_timestamp) OVER (PARTITION BY customer_id ORDER BY activity_timestamp) AS earlier,
           if(activity_timestamp <= earlier + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM actions
)
SELECT customer_id, min(activity_timestamp) AS session_start, max(activity_timestamp) AS session_end,
       count(*) AS event_count, count(*) FILTER (activity_type = 'transfer_funds') AS transfer_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY activity_timestamp) AS session_no FROM marked)
GROUP BY customer_id, session_no
