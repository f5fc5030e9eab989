-- Each transfer request with the first withdrawal from its account in the next ten minutes.
WITH requests AS (
    SELECT DISTINCT id AS activity_id, account_number, activity_timestamp FROM bronze_activity_log
    WHERE cdc_operation = 'INSERT' AND activity_type = 'transfer_funds'
        AND id IS NOT NULL AND account_number IS NOT NULL AND activity_timestamp IS NOT NULL
),
withdrawals AS (
    SELECT * FROM bronze_transactions WHERE cdc_operation = 'INSERT' AND txn_type = 'withdrawal' AND id IS NOT NULL
)
SELECT activity_id, r.account_number, activity_timestamp, w.id AS txn_id, txn_date, amount
FROM requests AS r
LEFT JOIN withdrawals AS w ON w.account_number = r.account_number
    AND txn_date BETWEEN activity_timestamp AND activity_timestamp + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY activity_id, r.account_number, activity_timestamp
                           ORDER BY txn_date, w.id, seq) = 1
