-- All transaction changes at their id's newest commit time.
SELECT seq, id, account_number, txn_date, txn_type, amount, description, cdc_timestamp, cdc_operation
FROM bronze_transactions
QUALIFY cdc_timestamp = max(cdc_timestamp) OVER (PARTITION BY id) AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
