-- The nulls in required columns.
WITH activity_inserts AS (
    SELECT * FROM bronze_activity_log WHERE cdc_operation = 'INSERT'
),
findings AS (
    SELECT 'customers', id, 'full_name' FROM silver_customers WHERE full_name IS NULL
    UNION ALL SELECT 'customers', id, 'address' FROM silver_customers WHERE address IS NULL
    UNION ALL SELECT 'customers', id, 'phone' FROM silver_customers WHERE phone IS NULL
    UNION ALL SELECT 'customers', id, 'email' FROM silver_customers WHERE email IS NULL
    UNION ALL SELECT 'customers', id, 'registration_datetime' FROM silver_customers WHERE registration_datetime IS NULL
    UNION ALL SELECT 'bank_accounts', id, 'balance' FROM silver_bank_accounts WHERE balance IS NULL
    UNION ALL SELECT 'transactions', id, 'txn_date' FROM silver_transactions WHERE txn_date IS NULL
    UNION ALL SELECT 'transactions', id, 'txn_type' FROM silver_transactions WHERE txn_type IS NULL
    UNION ALL SELECT 'transactions', id, 'amount' FROM silver_transactions WHERE amount IS NULL
    UNION ALL SELECT 'activity_log', id, 'activity_type' FROM activity_inserts WHERE activity_type IS NULL
    UNION ALL SELECT 'activity_log', id, 'activity_timestamp' FROM activity_inserts WHERE activity_timestamp IS NULL
)
SELECT * FROM findings AS f(table_name, id, column_name)
