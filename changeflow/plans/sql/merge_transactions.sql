-- The transactions after merging each id's newest change. A delete of an unknown id is inserted.
WITH winners AS (
    SELECT * FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1
        AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT id, account_number, txn_date, txn_type, amount, description
FROM silver_transactions ANTI JOIN winners USING (id)
UNION ALL
SELECT id, w.account_number, w.txn_date, w.txn_type, w.amount, w.description
FROM silver_transactions AS s JOIN winners AS w USING (id) WHERE w.cdc_operation <> 'DELETE'
UNION ALL
SELECT id, account_number, txn_date, txn_type, amount, description
FROM winners ANTI JOIN silver_transactions USING (id)
