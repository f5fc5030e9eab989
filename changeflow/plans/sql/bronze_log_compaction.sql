-- The accounts' change log without the old changes that a later old change supersedes.
WITH superseded AS (
    SELECT * FROM bronze_bank_accounts
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
        AND dms_timestamp < (SELECT max(dms_timestamp) FROM bronze_bank_accounts) - INTERVAL 48 HOUR
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) > 1
)
SELECT seq, op, id, account_number, balance, customer_id, cdc_timestamp, cdc_operation, dms_timestamp
FROM bronze_bank_accounts ANTI JOIN superseded USING (seq)
