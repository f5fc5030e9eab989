-- How far each account's balance and its transactions have moved since the full load.
WITH accounts AS (
    SELECT *, if(abs(balance) < 9999999999999.995, TRY_CAST(CAST(balance AS VARCHAR) AS DECIMAL(15, 2)), NULL) AS money
    FROM bronze_bank_accounts
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
opening_accounts AS (
    SELECT *, if(abs(balance) < 9999999999999.995, TRY_CAST(CAST(balance AS VARCHAR) AS DECIMAL(15, 2)), NULL) AS money
    FROM bronze_bank_accounts
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
        AND file_name LIKE 'LOAD%'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
transactions AS (
    SELECT *, if(abs(amount) < 9999999999999.995, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(15, 2)), NULL) AS money
    FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
opening_transactions AS (
    SELECT *, if(abs(amount) < 9999999999999.995, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(15, 2)), NULL) AS money
    FROM bronze_transactions
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
        AND file_name LIKE 'LOAD%'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1 AND cdc_operation <> 'DELETE'
),
ledger AS (
    SELECT account_number, sum(factor * CASE txn_type WHEN 'deposit' THEN money WHEN 'withdrawal' THEN -money END) AS net
    FROM (SELECT *, 1 AS factor FROM transactions UNION ALL SELECT *, -1 FROM opening_transactions)
    GROUP BY account_number
),
moved AS (
    SELECT a.id, a.account_number, CAST(a.money - if(o.id IS NULL, 0, o.money) AS DECIMAL(38, 2)) AS balance_change,
           CAST(coalesce(net, 0) AS DECIMAL(38, 2)) AS ledger_change
    FROM accounts AS a
    LEFT JOIN opening_accounts AS o ON o.id = a.id
    LEFT JOIN ledger ON ledger.account_number = a.account_number
    WHERE a.account_number IS NOT NULL
)
SELECT *, CAST(balance_change - ledger_change AS DECIMAL(38, 2)) AS unexplained FROM moved
