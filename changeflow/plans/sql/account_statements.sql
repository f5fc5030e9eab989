-- Each account's current transactions in booking order, with a running total.
WITH transactions AS (
    SELECT *, if(abs(amount) < 9999999999999.995, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(15, 2)), NULL) AS money
    FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
signed AS (
    SELECT *, coalesce(CASE txn_type WHEN 'deposit' THEN money WHEN 'withdrawal' THEN -money END, 0) AS signed_amount
    FROM transactions WHERE account_number IS NOT NULL AND txn_date IS NOT NULL
)
SELECT id, account_number, txn_date, row_number() OVER in_order AS line_no, signed_amount,
       sum(signed_amount) OVER in_order AS running_net
FROM signed
WINDOW in_order AS (PARTITION BY account_number ORDER BY txn_date, id)
