-- The columns that each customer update changed.
WITH cells AS (
    SELECT seq, id, cdc_timestamp, cdc_operation,
           unnest(['full_name', 'address', 'phone', 'email', 'registration_datetime']) AS column_name,
           unnest([
               full_name, address, phone, email, strftime(registration_datetime, '%Y-%m-%d %H:%M:%S.%f')
           ]) AS new_value
    FROM bronze_customers
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT seq, id, cdc_timestamp, column_name, lag(new_value) OVER in_order AS old_value, new_value
FROM cells
WINDOW in_order AS (PARTITION BY id, column_name ORDER BY cdc_timestamp, seq)
QUALIFY cdc_operation = 'UPDATE' AND lag(cdc_operation) OVER in_order <> 'DELETE'
    AND old_value IS DISTINCT FROM new_value
