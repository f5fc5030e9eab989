WITH winners AS (
    SELECT * FROM bronze_customers
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1
        AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
), earlier AS (
    SELECT id, full_name, address, phone, email, registration_datetime, branch_code
    FROM silver_customers WHERE id IS NOT NULL
), later AS (
    SELECT * FROM earlier ANTI JOIN winners USING (id)
    UNION ALL
    SELECT id, w.full_name, w.address, w.phone, w.email, w.registration_datetime, earlier.branch_code
    FROM winners AS w LEFT JOIN earlier USING (id)
    WHERE w.cdc_operation <> 'DELETE'
)
SELECT CASE WHEN id IN (SELECT id FROM later) THEN 'update_before' ELSE 'delete' END AS image, *
FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT CASE WHEN id IN (SELECT id FROM earlier) THEN 'update_after' ELSE 'insert' END, *
FROM (FROM later EXCEPT FROM earlier)
