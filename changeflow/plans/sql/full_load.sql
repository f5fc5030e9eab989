-- The customers' full load.
SELECT 'I' AS op, id, full_name, address, phone, email, registration_datetime, cdc_timestamp, cdc_operation, dms_timestamp
FROM bronze_customers WHERE file_name LIKE 'LOAD%.parquet'
