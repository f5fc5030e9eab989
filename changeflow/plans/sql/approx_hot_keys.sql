-- The key values that hold at least 1% of their column's rows, by a full count.
WITH changes AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
    UNION ALL BY NAME SELECT 'activity_log' AS table_name, * FROM bronze_activity_log
),
cells AS (
    SELECT table_name, unnest(['id', 'account_number', 'customer_id']) AS column_name,
           unnest([CAST(id AS VARCHAR), account_number, CAST(customer_id AS VARCHAR)]) AS key_value
    FROM changes
)
SELECT table_name, column_name, key_value, count(*) AS estimated_rows,
       CAST(sum(count(*)) OVER (PARTITION BY table_name, column_name) AS BIGINT) AS total_rows
FROM cells WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
QUALIFY estimated_rows * 100 >= total_rows
