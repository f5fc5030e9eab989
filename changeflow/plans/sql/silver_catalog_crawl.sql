-- The catalog compared with the footers of the silver files.
WITH found AS (
    SELECT folder, lower(entry.column_name) AS column_name, entry.column_type AS found_type
    FROM (SELECT *, unnest(footer_columns) AS entry FROM lake_files WHERE folder LIKE 'silver/%')
    WHERE entry.column_name IS NOT NULL AND entry.column_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY folder, lower(entry.column_name) ORDER BY last_modified DESC, file_name DESC, entry.column_type
    ) = 1
),
known AS (
    SELECT folder, lower(column_name) AS column_name, min(column_type) AS old_type FROM catalog_columns GROUP BY 1, 2
)
SELECT folder, column_name, coalesce(found_type, old_type) AS column_type, old_type,
       CASE WHEN old_type IS NULL THEN 'added' WHEN found_type IS NULL THEN 'deprecated'
            WHEN old_type = found_type THEN 'unchanged' ELSE 'changed' END AS column_state
FROM found FULL JOIN known USING (folder, column_name)
