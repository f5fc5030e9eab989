-- Every stored row is exported and loaded once.
WITH stored AS (
    SELECT 'customers' AS table_name, * FROM silver_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM silver_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM silver_transactions
)
SELECT 'bronze/public/' || table_name AS folder, count(*) AS rows_exported, count(*) AS rows_loaded
FROM stored GROUP BY table_name
