-- The customers' versions with their periods of validity.
WITH counted AS (
    SELECT *, (full_name, address, phone, email, registration_datetime) AS content FROM bronze_customers
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY seq = max(seq) OVER (PARTITION BY id, cdc_timestamp)
),
turns AS (
    SELECT * FROM counted
    WINDOW in_order AS (PARTITION BY id ORDER BY cdc_timestamp)
    QUALIFY cdc_operation = 'DELETE' OR lag(cdc_operation, 1, 'DELETE') OVER in_order = 'DELETE'
        OR lag(content) OVER in_order IS DISTINCT FROM content
),
bounds AS (
    SELECT *, lead(cdc_timestamp) OVER (PARTITION BY id ORDER BY cdc_timestamp) AS valid_to FROM turns
)
SELECT id, full_name, address, phone, email, registration_datetime,
       row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp) AS version_no,
       cdc_timestamp AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM bounds WHERE cdc_operation <> 'DELETE'
