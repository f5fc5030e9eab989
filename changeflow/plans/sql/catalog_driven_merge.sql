-- Each id's newest change of every table, if its operation is known. An empty table takes even a delete.
SELECT table_name, id, full_name, address, phone, email, registration_datetime,
       account_number, balance, customer_id, txn_date, txn_type, amount, description
FROM (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
)
WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY cdc_timestamp DESC, seq DESC) = 1
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
