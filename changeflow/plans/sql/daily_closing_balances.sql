-- Each account's last state on or before each day.
WITH usable AS (
    SELECT * FROM bronze_bank_accounts
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT balance_date, id, balance, customer_id,
       count(*) FILTER (CAST(cdc_timestamp AS DATE) = balance_date) OVER (PARTITION BY balance_date, id) AS change_count
FROM (SELECT DISTINCT CAST(cdc_timestamp AS DATE) AS balance_date FROM usable)
JOIN usable ON CAST(cdc_timestamp AS DATE) <= balance_date
QUALIFY row_number() OVER (PARTITION BY balance_date, id ORDER BY cdc_timestamp DESC, seq DESC) = 1
    AND cdc_operation <> 'DELETE'
