-- What the file-based load does to each table under its control record.
WITH changes AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
    UNION ALL BY NAME SELECT 'activity_log' AS table_name, * FROM bronze_activity_log
),
stored AS (
    SELECT 'customers' AS table_name, * FROM silver_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM silver_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM silver_transactions
),
loads AS (
    SELECT folder, date_trunc('second', arg_min(last_modified, file_name)) AS load_time
    FROM lake_files WHERE file_name LIKE 'LOAD%' GROUP BY folder
),
settings AS (
    SELECT table_name, coalesce(primary_key, 'null') <> 'null' AS keyed,
           coalesce(string_split(last_incremental_file, '/')[-1], '0.parquet') AS mark,
           coalesce(load_time > coalesce(
               if(regexp_full_match(last_full_load_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
                  TRY_CAST(last_full_load_date AS TIMESTAMP), NULL),
               TIMESTAMP '1900-01-01'
           ), false) AS reloaded
    FROM (VALUES ('customers'), ('bank_accounts'), ('transactions'), ('activity_log')) AS t(table_name)
    LEFT JOIN load_control AS c ON c.folder = 'bronze/public/' || table_name
    LEFT JOIN loads ON loads.folder = 'bronze/public/' || table_name
),
pending AS (
    SELECT * FROM changes JOIN settings USING (table_name) WHERE file_name LIKE '2%' AND file_name > mark
),
winners AS (
    SELECT * FROM pending WHERE keyed AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY file_name DESC, seq DESC) = 1
),
base AS (
    SELECT table_name, id FROM stored JOIN settings USING (table_name) WHERE NOT reloaded
    UNION ALL
    SELECT table_name, id FROM changes JOIN settings USING (table_name) WHERE reloaded AND file_name LIKE 'LOAD%'
),
result AS (
    SELECT table_name FROM base ANTI JOIN winners USING (table_name, id)
    UNION ALL SELECT table_name FROM winners WHERE op <> 'D'
    UNION ALL SELECT table_name FROM pending WHERE NOT keyed AND op = 'I'
)
SELECT table_name, reloaded,
       (SELECT count(DISTINCT file_name) FROM pending AS p WHERE p.table_name = s.table_name) AS files_read,
       (SELECT count(*) FROM pending AS p WHERE p.table_name = s.table_name) AS rows_read,
       coalesce((SELECT max(file_name) FROM pending AS p WHERE p.table_name = s.table_name), mark) AS new_mark,
       (SELECT count(*) FROM result AS r WHERE r.table_name = s.table_name) AS rows_after
FROM settings AS s
