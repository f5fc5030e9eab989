WITH sides AS (
    SELECT 'customers' AS table_name, id, false AS is_new,
           to_json((id, full_name, address, phone, email, registration_datetime)) AS content
    FROM silver_customers
    UNION ALL
    SELECT 'customers', id, true, to_json((id, full_name, address, phone, email, registration_datetime))
    FROM bronze_customers WHERE file_name LIKE 'LOAD%'
    UNION ALL
    SELECT 'bank_accounts', id, false, to_json((id, account_number, balance, customer_id))
    FROM silver_bank_accounts
    UNION ALL
    SELECT 'bank_accounts', id, true, to_json((id, account_number, balance, customer_id))
    FROM bronze_bank_accounts WHERE file_name LIKE 'LOAD%'
    UNION ALL
    SELECT 'transactions', id, false, to_json((id, account_number, txn_date, txn_type, amount, description))
    FROM silver_transactions
    UNION ALL
    SELECT 'transactions', id, true, to_json((id, account_number, txn_date, txn_type, amount, description))
    FROM bronze_transactions WHERE file_name LIKE 'LOAD%'
), copies AS (
    SELECT table_name, id >> 6 AS range_no,
           count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
    FROM sides GROUP BY table_name, id, content
)
SELECT table_name, range_no, CAST(sum(old_copies) AS BIGINT) AS old_rows, CAST(sum(new_copies) AS BIGINT) AS new_rows,
       bool_and(old_copies = new_copies) AS agrees
FROM copies GROUP BY table_name, range_no
