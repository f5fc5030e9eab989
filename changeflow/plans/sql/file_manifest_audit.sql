-- The listed row count of each file against the rows read from it.
WITH found AS (
    SELECT 'bronze/public/customers' AS folder, file_name FROM bronze_customers
    UNION ALL SELECT 'bronze/public/bank_accounts' AS folder, file_name FROM bronze_bank_accounts
    UNION ALL SELECT 'bronze/public/transactions' AS folder, file_name FROM bronze_transactions
    UNION ALL SELECT 'bronze/public/activity_log' AS folder, file_name FROM bronze_activity_log
    UNION ALL SELECT 'silver/customers' AS folder, file_name FROM silver_customers
    UNION ALL SELECT 'silver/bank_accounts' AS folder, file_name FROM silver_bank_accounts
    UNION ALL SELECT 'silver/transactions' AS folder, file_name FROM silver_transactions
),
listed AS (
    SELECT * FROM lake_files WHERE folder IN (
        'bronze/public/customers', 'bronze/public/bank_accounts', 'bronze/public/transactions',
        'bronze/public/activity_log', 'silver/customers', 'silver/bank_accounts', 'silver/transactions'
    )
)
SELECT folder, file_name, coalesce(rows_found, 0) AS rows_read, footer_rows,
       CASE WHEN size_bytes IS NULL THEN 'unlisted' WHEN footer_rows IS NULL THEN 'unreadable'
            WHEN footer_rows = coalesce(rows_found, 0) THEN 'ok' WHEN rows_found IS NULL THEN 'not_read'
            ELSE 'count_differs' END AS finding
FROM (SELECT folder, file_name, count(*) AS rows_found FROM found GROUP BY ALL)
FULL JOIN listed USING (folder, file_name)
WHERE rows_found > 0 OR file_name LIKE '%.parquet'
