-- The transactions after all valid changes, and the rejected changes with their reasons.
WITH judged AS (
    SELECT *, CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN cdc_timestamp IS NULL THEN 'no_timestamp'
        WHEN coalesce(cdc_operation, '') NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_operation'
        WHEN cdc_operation = 'DELETE' THEN NULL
        WHEN txn_date IS NULL OR txn_type IS NULL OR amount IS NULL THEN 'missing_value'
        WHEN NOT abs(amount) < 9999999999999.995 THEN 'bad_amount'
        WHEN length(account_number) > 50 OR length(txn_type) > 255 OR length(description) > 255 THEN 'too_long'
        WHEN account_number IS NOT NULL
            AND NOT EXISTS (FROM bronze_bank_accounts AS a WHERE a.account_number = t.account_number)
            THEN 'unknown_account'
    END AS reject_reason
    FROM bronze_transactions AS t
),
newest AS (
    SELECT * FROM judged WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1
)
SELECT id, account_number, txn_date, txn_type, amount, description, reject_reason, seq FROM judged WHERE reject_reason IS NOT NULL
UNION ALL
SELECT id, account_number, txn_date, txn_type, amount, description, NULL, NULL FROM newest WHERE cdc_operation <> 'DELETE'
UNION ALL
SELECT id, account_number, txn_date, txn_type, amount, description, NULL, NULL
FROM silver_transactions ANTI JOIN newest USING (id)
