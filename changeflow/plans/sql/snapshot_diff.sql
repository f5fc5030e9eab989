-- The rows that only the stored transactions have, or only their full load.
WITH stored AS (
    SELECT id, account_number, txn_date, txn_type, amount, description FROM silver_transactions WHERE id IS NOT NULL
),
loaded AS (
    SELECT id, account_number, txn_date, txn_type, amount, description FROM bronze_transactions
    WHERE id IS NOT NULL AND file_name LIKE 'LOAD%'
)
SELECT if(id IN (SELECT id FROM stored), 'update_after', 'insert') AS image, * FROM (FROM loaded EXCEPT FROM stored)
UNION ALL
SELECT if(id IN (SELECT id FROM loaded), 'update_before', 'delete'), * FROM (FROM stored EXCEPT FROM loaded)
