-- Each account's changes, numbered in file order.
SELECT seq, id, file_name, op, row_number() OVER in_order AS change_no,
       count(*) OVER (PARTITION BY id) AS change_count, lag(file_name) OVER in_order AS previous_file,
       lead(seq) OVER in_order IS NULL AS is_winner
FROM bronze_bank_accounts WHERE id IS NOT NULL AND file_name LIKE '2%'
WINDOW in_order AS (PARTITION BY id ORDER BY file_name, seq)
