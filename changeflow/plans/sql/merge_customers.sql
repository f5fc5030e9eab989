-- The customers after merging each id's newest change. A delete of an unknown id is inserted.
WITH winners AS (
    SELECT * FROM bronze_customers
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1
        AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT id, full_name, address, phone, email, registration_datetime, branch_code
FROM silver_customers ANTI JOIN winners USING (id)
UNION ALL
SELECT id, w.full_name, w.address, w.phone, w.email, w.registration_datetime, s.branch_code
FROM silver_customers AS s JOIN winners AS w USING (id) WHERE w.cdc_operation <> 'DELETE'
UNION ALL
SELECT id, full_name, address, phone, email, registration_datetime, NULL
FROM winners ANTI JOIN silver_customers USING (id)
