-- The change files past each folder's mark, in batches of 1000.
WITH pending AS (
    SELECT folder, file_name, size_bytes, row_number() OVER (PARTITION BY folder ORDER BY file_name) AS file_no
    FROM lake_files LEFT JOIN load_control USING (folder)
    WHERE folder LIKE 'bronze/%' AND file_name LIKE '2%'
        AND file_name > coalesce(string_split(last_incremental_file, '/')[-1], '0.parquet')
)
SELECT *, max(file_name) OVER (PARTITION BY folder, batch_no) AS batch_mark
FROM (SELECT *, (file_no - 1) // 1000 + 1 AS batch_no FROM pending)
