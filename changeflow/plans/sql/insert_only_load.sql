-- The activity log's full load and captured inserts.
SELECT 'I' AS op, id, account_number, customer_id, activity_type, activity_timestamp, description,
       cdc_timestamp, cdc_operation, dms_timestamp
FROM bronze_activity_log WHERE file_name LIKE 'LOAD%' OR (file_name LIKE '2%' AND op = 'I')
