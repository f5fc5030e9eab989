-- The first arrival of each transaction change, with its number of copies.
SELECT min(seq) AS seq, arg_min(file_name, seq) AS file_name,
       op, id, account_number, txn_date, txn_type, amount, description, cdc_timestamp, cdc_operation,
       count(*) AS copies, max(dms_timestamp) AS last_arrival
FROM bronze_transactions GROUP BY ALL
