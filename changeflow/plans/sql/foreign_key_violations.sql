-- The current rows whose customer or account has no current row.
WITH changes AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
    UNION ALL BY NAME SELECT 'activity_log' AS table_name, * FROM bronze_activity_log
),
usable AS (
    SELECT * FROM changes
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
),
live AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY cdc_timestamp DESC, seq DESC) = 1
        AND cdc_operation <> 'DELETE'
)
SELECT table_name, id, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS missing_value,
       EXISTS (FROM usable AS p WHERE p.table_name = 'customers' AND p.id = c.customer_id) AS parent_seen
FROM live AS c
WHERE customer_id IS NOT NULL AND NOT EXISTS (FROM live AS p WHERE p.table_name = 'customers' AND p.id = c.customer_id)
UNION ALL
SELECT table_name, id, 'account_number', account_number,
       EXISTS (FROM usable AS p WHERE p.table_name = 'bank_accounts' AND p.account_number = c.account_number)
FROM live AS c
WHERE account_number IS NOT NULL
    AND NOT EXISTS (FROM live AS p WHERE p.table_name = 'bank_accounts' AND p.account_number = c.account_number)
