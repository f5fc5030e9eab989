-- The emails and account numbers that several ids hold.
WITH held AS (
    SELECT 'customers' AS table_name, 'email' AS column_name, email AS shared_value, id FROM silver_customers
    UNION ALL SELECT 'bank_accounts', 'account_number', account_number, id FROM silver_bank_accounts
)
SELECT table_name, column_name, shared_value, count(DISTINCT id) AS id_count, min(id) AS first_id,
       max(id) AS last_id, count(*) AS row_count
FROM held WHERE id IS NOT NULL AND shared_value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT id) > 1
