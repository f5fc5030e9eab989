-- The changes that can't follow their id's previous one.
WITH changes AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
    UNION ALL BY NAME SELECT 'activity_log' AS table_name, * FROM bronze_activity_log
),
kept AS (
    SELECT table_name, id, cdc_timestamp, cdc_operation, min(seq) AS seq FROM changes
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    GROUP BY ALL
),
steps AS (
    SELECT table_name, seq, id, cdc_operation,
           lag(cdc_operation) OVER (PARTITION BY table_name, id ORDER BY cdc_timestamp, seq) AS previous_operation
    FROM kept
)
SELECT *, CASE WHEN cdc_operation <> 'INSERT' AND previous_operation IS NULL THEN 'never_inserted'
               WHEN cdc_operation <> 'INSERT' AND previous_operation = 'DELETE' THEN 'after_delete'
               WHEN cdc_operation = 'INSERT' AND previous_operation IN ('INSERT', 'UPDATE') THEN 'inserted_twice'
          END AS anomaly
FROM steps WHERE anomaly IS NOT NULL
