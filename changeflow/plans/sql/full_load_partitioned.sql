-- The transactions' full load.
SELECT 'I' AS op, id, account_number, txn_date, txn_type, amount, description,
       cdc_timestamp, cdc_operation, dms_timestamp
FROM bronze_transactions WHERE file_name LIKE 'LOAD%.parquet'
