-- The bank accounts after merging each id's newest change. A delete of an unknown id is inserted.
WITH winners AS (
    SELECT * FROM bronze_bank_accounts
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1
        AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT id, account_number, balance, customer_id
FROM silver_bank_accounts ANTI JOIN winners USING (id)
UNION ALL
SELECT id, w.account_number, w.balance, w.customer_id
FROM silver_bank_accounts AS s JOIN winners AS w USING (id) WHERE w.cdc_operation <> 'DELETE'
UNION ALL
SELECT id, account_number, balance, customer_id
FROM winners ANTI JOIN silver_bank_accounts USING (id)
