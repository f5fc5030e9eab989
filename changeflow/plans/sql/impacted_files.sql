-- The stored transaction files that hold a changed id.
SELECT file_name, count(*) AS stored_rows, count(c.id) AS hit_rows, count(DISTINCT c.id) AS hit_ids,
       count(*) - count(c.id) AS carried_rows
FROM silver_transactions AS s
LEFT JOIN (SELECT DISTINCT id FROM bronze_transactions WHERE file_name LIKE '2%') AS c ON c.id = s.id
GROUP BY file_name HAVING count(c.id) > 0
