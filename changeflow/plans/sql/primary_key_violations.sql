-- The null and repeated ids.
WITH audited AS (
    SELECT 'customers' AS table_name, * FROM silver_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM silver_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM silver_transactions
    UNION ALL BY NAME SELECT 'activity_log' AS table_name, * FROM bronze_activity_log WHERE cdc_operation = 'INSERT'
)
SELECT table_name, id, if(id IS NULL, 'null_key', 'duplicate_key') AS violation, count(*) AS row_count,
       count(DISTINCT (
           full_name, address, phone, email, registration_datetime, account_number, balance, customer_id,
           txn_date, txn_type, amount, description, activity_type, activity_timestamp
       )) AS variants,
       count(DISTINCT file_name) AS file_count
FROM audited GROUP BY table_name, id HAVING id IS NULL OR count(*) > 1
