-- The money and booking times of the captured rows, with the database's types and defaults.
WITH changes AS (
    SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
),
judged AS (
    SELECT *, coalesce(balance, amount) AS given,
           if(abs(given) < 9999999999999.995, TRY_CAST(CAST(given AS VARCHAR) AS DECIMAL(15, 2)), NULL) AS fitted,
           if(table_name = 'bank_accounts', balance IS NULL, txn_date IS NULL)
               AND cdc_operation IS DISTINCT FROM 'DELETE' AS defaulted
    FROM changes
)
SELECT table_name, seq, id,
       if(defaulted AND table_name = 'bank_accounts', 0, fitted) AS money_value,
       if(defaulted AND table_name = 'transactions', coalesce(cdc_timestamp, dms_timestamp), txn_date) AS txn_date,
       defaulted, given IS NOT NULL AND fitted IS NULL AS unfit
FROM judged
