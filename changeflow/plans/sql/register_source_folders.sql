-- The control records, with a new one for each bronze folder that had none.
SELECT folder, primary_key, partition_key, last_full_load_date, last_incremental_file, out_folder, false AS is_new
FROM load_control
UNION ALL
SELECT DISTINCT folder, 'null', 'null', '1900-01-01 00:00:00', folder || '/0.parquet',
       'silver/' || split_part(folder, '/', 3), true
FROM lake_files ANTI JOIN load_control USING (folder)
WHERE regexp_full_match(folder, 'bronze/[^/]+/[^/]+')
