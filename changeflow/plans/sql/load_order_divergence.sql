-- The transactions whose last change by file order and by commit time disagree.
WITH usable AS (
    SELECT * FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
        AND file_name LIKE '2%'
),
by_file AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, seq DESC) = 1
),
by_time AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1
)
SELECT id, f.seq AS file_seq, t.seq AS time_seq,
       CASE WHEN f.cdc_operation = 'DELETE' AND t.cdc_operation = 'DELETE' THEN NULL
            WHEN t.cdc_operation = 'DELETE' THEN 'revived'
            WHEN f.cdc_operation = 'DELETE' THEN 'lost'
            WHEN (f.account_number, f.txn_date, f.txn_type, f.amount, f.description)
                IS DISTINCT FROM (t.account_number, t.txn_date, t.txn_type, t.amount, t.description) THEN 'stale'
       END AS divergence
FROM by_file AS f JOIN by_time AS t USING (id) WHERE divergence IS NOT NULL
