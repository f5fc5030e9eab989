-- The transactions after all usable changes, whatever their order of arrival.
WITH newest AS (
    SELECT * FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1
)
SELECT id, account_number, txn_date, txn_type, amount, description, cdc_timestamp AS changed_at
FROM newest WHERE cdc_operation <> 'DELETE'
UNION ALL
SELECT id, account_number, txn_date, txn_type, amount, description, NULL
FROM silver_transactions ANTI JOIN newest USING (id)
