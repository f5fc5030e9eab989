-- What each daily merge does, found by following every id's number of stored rows from batch to batch.
WITH RECURSIVE changes AS (
    SELECT *, CAST(dms_timestamp AS DATE) AS batch_date FROM (
        SELECT 'customers' AS table_name, * FROM bronze_customers
        UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
        UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
    )
),
stored AS (
    SELECT 'customers' AS table_name, * FROM silver_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM silver_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM silver_transactions
),
winners AS (
    SELECT table_name, id, batch_date, cdc_operation,
           row_number() OVER (PARTITION BY table_name, id ORDER BY batch_date) AS step
    FROM (
        SELECT * FROM changes WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY table_name, id, batch_date ORDER BY cdc_timestamp DESC, seq DESC) = 1
    )
    WHERE cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
),
steps AS (
    SELECT table_name, id, CAST(0 AS BIGINT) AS step, CAST(NULL AS DATE) AS batch_date,
           CAST(0 AS BIGINT) AS rows_before, count(s.id) AS rows_now
    FROM winners LEFT JOIN stored AS s USING (table_name, id) WHERE step = 1 GROUP BY table_name, id
    UNION ALL
    SELECT w.table_name, w.id, w.step, w.batch_date, rows_now,
           CASE WHEN rows_now = 0 THEN 1 WHEN cdc_operation = 'DELETE' THEN 0 ELSE rows_now END
    FROM steps AS s JOIN winners AS w ON w.table_name = s.table_name AND w.id = s.id AND w.step = s.step + 1
),
effects AS (
    SELECT table_name, batch_date, rows_read,
           count(*) FILTER (rows_before = 0) AS inserted,
           count(*) FILTER (rows_before > 0 AND rows_now > 0) AS updated,
           count(*) FILTER (rows_now = 0) AS deleted,
           coalesce(sum(rows_now - rows_before), 0) AS growth
    FROM (SELECT table_name, batch_date, count(*) AS rows_read FROM changes GROUP BY ALL)
    LEFT JOIN steps USING (table_name, batch_date)
    GROUP BY ALL
)
SELECT table_name, batch_date, rows_read, inserted, updated, deleted,
       rows_read - inserted - updated - deleted AS skipped,
       CAST((SELECT count(*) FROM stored WHERE stored.table_name = effects.table_name)
            + sum(growth) OVER (PARTITION BY table_name ORDER BY batch_date) AS BIGINT) AS rows_after
FROM effects
