-- The monthly totals of each account's current transactions, made from scratch.
WITH transactions AS (
    SELECT *, if(abs(amount) < 9999999999999.995, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(15, 2)), NULL) AS money
    FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
)
SELECT account_number, CAST(date_trunc('month', txn_date) AS DATE) AS txn_month, count(*) AS txn_count,
       coalesce(sum(money) FILTER (txn_type = 'deposit'), 0) AS deposits,
       coalesce(sum(money) FILTER (txn_type = 'withdrawal'), 0) AS withdrawals
FROM transactions GROUP BY ALL
