-- Each current customer's accounts, transactions and activity.
WITH customers AS (
    SELECT * FROM bronze_customers
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
accounts AS (
    SELECT *, if(abs(balance) < 9999999999999.995, TRY_CAST(CAST(balance AS VARCHAR) AS DECIMAL(15, 2)), NULL) AS money
    FROM bronze_bank_accounts
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
transactions AS (
    SELECT * FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
activity AS (
    SELECT * FROM bronze_activity_log
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
held AS (
    SELECT customer_id AS id, count(*) AS account_count, sum(money) AS total_balance FROM accounts GROUP BY 1
),
booked AS (
    SELECT customer_id AS id, count(DISTINCT t.id) AS txn_count, max(txn_date) AS last_txn_date
    FROM accounts JOIN transactions AS t USING (account_number) GROUP BY 1
),
active AS (
    SELECT customer_id AS id, count(*) AS activity_count, max(activity_timestamp) AS last_activity
    FROM activity GROUP BY 1
)
SELECT id, full_name, coalesce(account_count, 0) AS account_count, coalesce(total_balance, 0) AS total_balance,
       coalesce(txn_count, 0) AS txn_count, last_txn_date, coalesce(activity_count, 0) AS activity_count, last_activity
FROM customers LEFT JOIN held USING (id) LEFT JOIN booked USING (id) LEFT JOIN active USING (id)
