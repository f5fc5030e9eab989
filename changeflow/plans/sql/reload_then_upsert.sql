-- The accounts' full load with each id's last row in the change files applied.
WITH winners AS (
    SELECT * FROM bronze_bank_accounts
    WHERE file_name LIKE '2%' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, seq DESC) = 1
)
SELECT op, id, account_number, balance, customer_id, cdc_timestamp, cdc_operation, dms_timestamp
FROM winners WHERE op <> 'D'
UNION ALL
SELECT 'I', id, account_number, balance, customer_id, cdc_timestamp, cdc_operation, dms_timestamp
FROM bronze_bank_accounts ANTI JOIN winners USING (id) WHERE file_name LIKE 'LOAD%'
