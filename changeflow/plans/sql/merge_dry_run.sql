-- What one merge of all captured changes would do to each table.
WITH changes AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
),
stored AS (
    SELECT 'customers' AS table_name, * FROM silver_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM silver_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM silver_transactions
),
winners AS (
    SELECT * FROM changes WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY cdc_timestamp DESC, seq DESC) = 1
        AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
),
matched AS (
    SELECT table_name, cdc_operation,
           (SELECT count(*) FROM stored AS s WHERE s.table_name = w.table_name AND s.id = w.id) AS stored_rows
    FROM winners AS w
)
SELECT table_name, count(*) FILTER (stored_rows = 0) AS inserted,
       count(*) FILTER (stored_rows > 0 AND cdc_operation <> 'DELETE') AS updated,
       count(*) FILTER (stored_rows > 0 AND cdc_operation = 'DELETE') AS deleted,
       CAST(inserted - coalesce(sum(stored_rows) FILTER (cdc_operation = 'DELETE'), 0) AS BIGINT) AS growth
FROM (VALUES ('customers'), ('bank_accounts'), ('transactions')) AS t(table_name)
LEFT JOIN matched USING (table_name)
GROUP BY table_name
