-- Each changed id with every stored file that holds it.
SELECT DISTINCT id, file_name FROM silver_transactions
WHERE id IN (SELECT id FROM bronze_transactions WHERE file_name LIKE '2%')
