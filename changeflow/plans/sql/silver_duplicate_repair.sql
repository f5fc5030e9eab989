-- Each account's row from its newest file, unless that row is empty.
WITH best AS (
    SELECT id, account_number, balance, customer_id, count(*) OVER (PARTITION BY id) - 1 AS rows_removed
    FROM silver_bank_accounts
    LEFT JOIN (FROM lake_files WHERE folder = 'silver/bank_accounts') USING (file_name)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_modified DESC NULLS LAST, file_name DESC, balance DESC NULLS LAST,
                                 account_number DESC NULLS LAST, customer_id DESC NULLS LAST
    ) = 1
)
SELECT * FROM best WHERE account_number IS NOT NULL OR balance IS NOT NULL OR customer_id IS NOT NULL
