-- The current transactions with their account and owner as of their first commit.
WITH transactions AS (
    SELECT *, min(cdc_timestamp) OVER (PARTITION BY id) AS committed_at FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
accounts AS (
    SELECT * FROM bronze_bank_accounts
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE')
    QUALIFY seq = max(seq) OVER (PARTITION BY account_number, cdc_timestamp)
),
customers AS (
    SELECT * FROM bronze_customers
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE')
    QUALIFY seq = max(seq) OVER (PARTITION BY id, cdc_timestamp)
)
SELECT t.id, t.account_number, amount, committed_at, a.id AS account_id, balance, customer_id, full_name
FROM transactions AS t
ASOF LEFT JOIN accounts AS a ON a.account_number = t.account_number AND committed_at >= a.cdc_timestamp
ASOF LEFT JOIN customers AS c ON c.id = a.customer_id AND committed_at >= c.cdc_timestamp
