-- The runs of offsets that have no message, several, or lie between the last message and the commit.
WITH offsets AS (
    SELECT topic, partition_no, offset_no, next_offset, count(*) - 1 AS extra
    FROM broker_messages LEFT JOIN broker_commits USING (topic, partition_no)
    GROUP BY ALL
), findings AS (
    SELECT topic, partition_no,
           coalesce(lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) + 1, next_offset)
               AS first_offset,
           offset_no - 1 AS last_offset, 'missing' AS finding, 0 AS extra_rows
    FROM offsets
    UNION ALL
    SELECT topic, partition_no, max(offset_no) + 1, next_offset - 1, 'commit_ahead', 0
    FROM offsets GROUP BY topic, partition_no, next_offset
    UNION ALL
    SELECT topic, partition_no, min(offset_no), max(offset_no), 'redelivered', sum(extra)
    FROM (
        SELECT *, offset_no - row_number() OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS run
        FROM offsets WHERE extra > 0
    )
    GROUP BY topic, partition_no, run
)
SELECT topic, partition_no, first_offset, last_offset, finding, last_offset - first_offset + 1 AS offset_count,
       CAST(extra_rows AS BIGINT) AS extra_rows
FROM findings WHERE first_offset <= last_offset
