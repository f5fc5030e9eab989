-- What capture delivered per table and day.
WITH changes AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
    UNION ALL BY NAME SELECT 'activity_log' AS table_name, * FROM bronze_activity_log
),
marked AS (
    SELECT *, coalesce(
        id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE'), false
    ) AS usable
    FROM changes WHERE file_name LIKE '2%'
)
SELECT table_name, CAST(dms_timestamp AS DATE) AS batch_date, count(DISTINCT file_name) AS file_count,
       count(*) FILTER (usable AND cdc_operation = 'INSERT') AS inserts,
       count(*) FILTER (usable AND cdc_operation = 'UPDATE') AS updates,
       count(*) FILTER (usable AND cdc_operation = 'DELETE') AS deletes,
       count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (usable AND newest_so_far > cdc_timestamp) AS out_of_order,
       max(epoch_us(dms_timestamp) - epoch_us(cdc_timestamp)) FILTER (usable) AS max_lag_us
FROM (
    SELECT *, max(cdc_timestamp) OVER (PARTITION BY table_name, id, usable ORDER BY seq) AS newest_so_far FROM marked
)
GROUP BY ALL
