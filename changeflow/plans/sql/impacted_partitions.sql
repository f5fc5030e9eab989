-- The rows that an upsert takes from and adds to each transaction type and month.
WITH winners AS (
    SELECT * FROM bronze_transactions
    WHERE file_name LIKE '2%' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, seq DESC) = 1
),
moves AS (
    SELECT txn_type, txn_date, if(id IN (SELECT id FROM winners), 'leaves', 'stays') AS move FROM silver_transactions
    UNION ALL
    SELECT txn_type, txn_date, 'arrives' FROM winners WHERE op <> 'D'
)
SELECT txn_type, CAST(date_trunc('month', txn_date) AS DATE) AS txn_month,
       count(*) FILTER (move <> 'arrives') AS stored_rows, count(*) FILTER (move = 'leaves') AS leaving_rows,
       count(*) FILTER (move = 'arrives') AS arriving_rows, count(*) FILTER (move <> 'leaves') AS rows_after
FROM moves GROUP BY ALL
