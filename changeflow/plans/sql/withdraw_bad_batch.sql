-- How the current transactions differ without the batch of 4 March 2024.
WITH stored AS (
    SELECT * FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
repaired AS (
    SELECT * FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
        AND CAST(dms_timestamp AS DATE) <> DATE '2024-03-04'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
)
SELECT CASE WHEN r.id IS NULL THEN 'remove' WHEN s.id IS NULL THEN 'restore' ELSE 'revert' END AS repair,
       coalesce(s.id, r.id) AS id, r.account_number, r.txn_date, r.txn_type, r.amount, r.description
FROM stored AS s FULL JOIN repaired AS r ON r.id = s.id
WHERE (s.id, s.account_number, s.txn_date, s.txn_type, s.amount, s.description)
    IS DISTINCT FROM (r.id, r.account_number, r.txn_date, r.txn_type, r.amount, r.description)
