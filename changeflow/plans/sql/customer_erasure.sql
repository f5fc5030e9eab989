-- The captured rows that belong to deleted customers.
WITH customers AS (
    SELECT * FROM bronze_customers
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation = 'DELETE'
),
accounts AS (
    SELECT * FROM bronze_bank_accounts
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1
        AND customer_id IN (SELECT id FROM customers)
),
transactions AS (
    SELECT * FROM bronze_transactions WHERE account_number IN (SELECT account_number FROM accounts)
),
activity AS (
    SELECT * FROM bronze_activity_log
    WHERE account_number IN (SELECT account_number FROM accounts) OR customer_id IN (SELECT id FROM customers)
)
SELECT 'customers' AS table_name, seq, id FROM bronze_customers SEMI JOIN customers USING (id)
UNION ALL
SELECT 'bank_accounts', seq, id FROM bronze_bank_accounts SEMI JOIN accounts USING (id)
UNION ALL
SELECT 'transactions', seq, id FROM bronze_transactions
WHERE seq IN (SELECT seq FROM transactions) OR id IN (SELECT id FROM transactions)
UNION ALL
SELECT 'activity_log', seq, id FROM bronze_activity_log
WHERE seq IN (SELECT seq FROM activity) OR id IN (SELECT id FROM activity)
