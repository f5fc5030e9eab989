-- The ids with several changes at their newest commit time.
WITH changes AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
),
stored AS (
    SELECT 'customers' AS table_name, * FROM silver_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM silver_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM silver_transactions
),
newest AS (
    SELECT * FROM changes WHERE id IS NOT NULL
    QUALIFY cdc_timestamp = max(cdc_timestamp) OVER (PARTITION BY table_name, id)
        AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
),
tied AS (
    SELECT table_name, id, cdc_timestamp, count(*) AS candidates,
           count(DISTINCT (
               full_name, address, phone, email, registration_datetime, account_number, balance, customer_id,
               txn_date, txn_type, amount, description, cdc_operation
           )) AS variants
    FROM newest GROUP BY ALL HAVING count(*) > 1
)
SELECT *, CASE WHEN stored_rows > 0 THEN 'merge_fails' ELSE 'inserts_duplicates' END AS effect
FROM (
    SELECT *, (SELECT count(*) FROM stored AS s WHERE s.table_name = t.table_name AND s.id = t.id) AS stored_rows
    FROM tied AS t
)
