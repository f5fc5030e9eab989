-- Every account ever seen, with its last values and whether it is deleted.
SELECT id, account_number, balance, customer_id,
       first_value(cdc_operation) OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 'DELETE' AS is_deleted,
       min(cdc_timestamp) OVER (PARTITION BY id) AS first_seen,
       max(cdc_timestamp) OVER (PARTITION BY id) AS changed_at
FROM bronze_bank_accounts
WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_operation = 'DELETE', cdc_timestamp DESC, seq DESC) = 1
