-- Whether each bronze folder has a full load that is newer than its control record.
WITH loads AS (
    SELECT folder, count(*) FILTER (file_name LIKE 'LOAD%') AS load_files,
           date_trunc('second', arg_min(last_modified, file_name) FILTER (file_name LIKE 'LOAD%')) AS load_time
    FROM lake_files WHERE folder LIKE 'bronze/%' GROUP BY folder
),
timed AS (
    SELECT loads.*,
           coalesce(
               if(regexp_full_match(last_full_load_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
                  TRY_CAST(last_full_load_date AS TIMESTAMP), NULL),
               TIMESTAMP '1900-01-01'
           ) AS recorded_time
    FROM loads LEFT JOIN load_control USING (folder)
)
SELECT *, coalesce(load_time > recorded_time, false) AS reload_due FROM timed
