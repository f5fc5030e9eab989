-- One reading of the change metadata of all tables.
WITH changes AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
    UNION ALL BY NAME SELECT 'activity_log' AS table_name, * FROM bronze_activity_log
),
readings AS (
    SELECT *, CASE WHEN file_name LIKE 'LOAD%' THEN 'load' WHEN file_name LIKE '2%' THEN 'change'
                   ELSE 'stray' END AS phase,
           CASE WHEN cdc_operation IN ('INSERT', 'UPDATE', 'DELETE') THEN left(cdc_operation, 1) END AS by_word,
           CASE WHEN op IN ('I', 'U', 'D') THEN op END AS by_letter
    FROM changes
)
SELECT table_name, seq, id, phase, if(phase = 'load', 'I', coalesce(by_word, by_letter)) AS change_kind,
       coalesce(by_word <> by_letter, false) AS at_odds, coalesce(cdc_timestamp, dms_timestamp) AS changed_at
FROM readings
