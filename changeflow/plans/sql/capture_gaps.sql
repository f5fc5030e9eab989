-- The pauses between change files that last over an hour and over twice their folder's mean.
WITH arrivals AS (
    SELECT DISTINCT folder, date_trunc('second', last_modified) AS arrival
    FROM lake_files WHERE folder LIKE 'bronze/%' AND file_name LIKE '2%'
),
gaps AS (
    SELECT folder, lag(arrival) OVER (PARTITION BY folder ORDER BY arrival) AS gap_start, arrival AS gap_end
    FROM arrivals
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds FROM gaps WHERE gap_start IS NOT NULL
QUALIFY gap_seconds > 3600 AND gap_seconds > 2 * avg(gap_seconds) OVER (PARTITION BY folder)
