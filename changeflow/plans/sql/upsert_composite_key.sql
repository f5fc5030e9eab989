-- The last row in the change files for each customer and activity type.
WITH winners AS (
    SELECT * FROM bronze_activity_log
    WHERE file_name LIKE '2%' AND customer_id IS NOT NULL AND activity_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, activity_type ORDER BY file_name DESC, seq DESC) = 1
)
SELECT id, account_number, customer_id, activity_type, activity_timestamp, description, op FROM winners WHERE op <> 'D'
