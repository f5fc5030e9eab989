-- The text that is too long and the money that doesn't fit decimal(15,2).
WITH activity_inserts AS (
    SELECT * FROM bronze_activity_log WHERE cdc_operation = 'INSERT'
),
texts AS (
    SELECT 'customers', id, 'full_name', full_name, 100 FROM silver_customers
    UNION ALL SELECT 'customers', id, 'address', address, 255 FROM silver_customers
    UNION ALL SELECT 'customers', id, 'phone', phone, 100 FROM silver_customers
    UNION ALL SELECT 'customers', id, 'email', email, 100 FROM silver_customers
    UNION ALL SELECT 'bank_accounts', id, 'account_number', account_number, 50 FROM silver_bank_accounts
    UNION ALL SELECT 'transactions', id, 'account_number', account_number, 50 FROM silver_transactions
    UNION ALL SELECT 'transactions', id, 'txn_type', txn_type, 255 FROM silver_transactions
    UNION ALL SELECT 'transactions', id, 'description', description, 255 FROM silver_transactions
    UNION ALL SELECT 'activity_log', id, 'account_number', account_number, 50 FROM activity_inserts
    UNION ALL SELECT 'activity_log', id, 'activity_type', activity_type, 100 FROM activity_inserts
    UNION ALL SELECT 'activity_log', id, 'description', description, 255 FROM activity_inserts
),
amounts AS (
    SELECT 'bank_accounts', id, 'balance', balance FROM silver_bank_accounts
    UNION ALL SELECT 'transactions', id, 'amount', amount FROM silver_transactions
)
SELECT table_name, id, column_name, 'too_long' AS violation, CAST(length(content) AS INTEGER) AS text_length
FROM texts AS t(table_name, id, column_name, content, max_length) WHERE length(content) > max_length
UNION ALL
SELECT table_name, id, column_name, if(isfinite(amount), 'out_of_range', 'not_finite'), NULL
FROM amounts AS a(table_name, id, column_name, amount) WHERE NOT abs(amount) < 9999999999999.995
