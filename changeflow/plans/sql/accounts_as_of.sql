-- The accounts and their owners at noon on 4 March 2024.
WITH accounts AS (
    SELECT * FROM bronze_bank_accounts
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
        AND cdc_timestamp <= TIMESTAMP '2024-03-04 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
customers AS (
    SELECT * FROM bronze_customers
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
        AND cdc_timestamp <= TIMESTAMP '2024-03-04 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
)
SELECT a.id, account_number, balance, customer_id, a.cdc_timestamp AS changed_at,
       a.dms_timestamp > TIMESTAMP '2024-03-04 12:00:00' AS arrived_later, c.id IS NOT NULL AS owner_found,
       full_name, email
FROM accounts AS a LEFT JOIN customers AS c ON c.id = a.customer_id
