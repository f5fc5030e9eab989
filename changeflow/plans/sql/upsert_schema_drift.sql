-- The stored customers with each id's last row in the change files applied, in the columns of both.
WITH winners AS (
    SELECT * FROM bronze_customers
    WHERE file_name LIKE '2%' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, seq DESC) = 1
)
SELECT * EXCLUDE (file_name) FROM silver_customers ANTI JOIN winners USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (seq, file_name) FROM winners WHERE op <> 'D'
