-- The differences between the current transactions before and after each daily batch.
WITH usable AS (
    SELECT * FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
),
days AS (
    SELECT DISTINCT CAST(dms_timestamp AS DATE) AS batch_date FROM usable
),
earlier AS (
    SELECT batch_date, id, account_number, txn_date, txn_type, amount, description
    FROM days JOIN usable ON CAST(dms_timestamp AS DATE) < batch_date
    QUALIFY row_number() OVER (PARTITION BY batch_date, id ORDER BY cdc_timestamp DESC, seq DESC) = 1
        AND cdc_operation <> 'DELETE'
),
later AS (
    SELECT batch_date, id, account_number, txn_date, txn_type, amount, description
    FROM days JOIN usable ON CAST(dms_timestamp AS DATE) <= batch_date
    QUALIFY row_number() OVER (PARTITION BY batch_date, id ORDER BY cdc_timestamp DESC, seq DESC) = 1
        AND cdc_operation <> 'DELETE'
)
SELECT batch_date, if((batch_date, id) IN (SELECT (batch_date, id) FROM earlier), 'update_after', 'insert') AS image,
       * EXCLUDE (batch_date)
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT batch_date, if((batch_date, id) IN (SELECT (batch_date, id) FROM later), 'update_before', 'delete'),
       * EXCLUDE (batch_date)
FROM (FROM earlier EXCEPT FROM later)
