-- The stored transactions with each id's last row in the change files applied.
WITH winners AS (
    SELECT * FROM bronze_transactions
    WHERE file_name LIKE '2%' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, seq DESC) = 1
)
SELECT id, account_number, txn_date, txn_type, amount, description FROM winners WHERE op <> 'D'
UNION ALL
SELECT id, account_number, txn_date, txn_type, amount, description FROM silver_transactions ANTI JOIN winners USING (id)
