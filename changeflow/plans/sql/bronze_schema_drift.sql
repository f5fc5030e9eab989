-- The columns in which each change file differs from the one before it.
WITH files AS (
    SELECT *, lag(file_name) OVER (PARTITION BY folder ORDER BY file_name) AS previous_file
    FROM lake_files WHERE folder LIKE 'bronze/%' AND file_name LIKE '2%' AND footer_columns IS NOT NULL
),
typed AS (
    SELECT folder, file_name, entry.column_name AS column_name, min(entry.column_type) AS column_type
    FROM (SELECT *, unnest(footer_columns) AS entry FROM files)
    WHERE entry.column_name IS NOT NULL AND entry.column_type IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT f.folder, f.file_name, previous_file, column_name, column_type AS old_type
    FROM files AS f JOIN typed AS t ON t.folder = f.folder AND t.file_name = f.previous_file
),
later AS (
    SELECT folder, file_name, previous_file, column_name, column_type AS new_type
    FROM files JOIN typed USING (folder, file_name)
)
SELECT folder, file_name, column_name, previous_file,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS drift,
       old_type, new_type
FROM earlier FULL JOIN later USING (folder, file_name, previous_file, column_name)
WHERE previous_file IS NOT NULL AND old_type IS DISTINCT FROM new_type
