-- The rows per bucket of each silver table: 32-bit Murmur3 of the bucket column, worked out step by step.
WITH stored AS (
    SELECT 'customers' AS table_name, 'id' AS bucket_column, id FROM silver_customers
    UNION ALL SELECT 'bank_accounts', 'customer_id', customer_id FROM silver_bank_accounts
    UNION ALL SELECT 'transactions', 'id', id FROM silver_transactions
),
halves AS (
    SELECT *, CAST(id & 4294967295 AS HUGEINT) AS low, CAST((id >> 32) & 4294967295 AS HUGEINT) AS high
    FROM stored
),
scaled AS (SELECT *, (low * 3432918353) & 4294967295 AS a, (high * 3432918353) & 4294967295 AS b FROM halves),
blocks AS (
    SELECT *, (((a << 15) | (a >> 17)) * 461845907) & 4294967295 AS h1,
           (((b << 15) | (b >> 17)) * 461845907) & 4294967295 AS k2
    FROM scaled
),
first_mixed AS (SELECT *, xor((((h1 << 13) | (h1 >> 19)) * 5 + 3864292196) & 4294967295, k2) AS h2 FROM blocks),
both_mixed AS (SELECT *, xor((((h2 << 13) | (h2 >> 19)) * 5 + 3864292196) & 4294967295, 8) AS h3 FROM first_mixed),
spread AS (SELECT *, (xor(h3, h3 >> 16) * 2246822507) & 4294967295 AS h4 FROM both_mixed),
hashed AS (SELECT *, (xor(h4, h4 >> 13) * 3266489909) & 4294967295 AS h5 FROM spread)
SELECT table_name, bucket_column, CAST(xor(h5, h5 >> 16) % 16 AS INTEGER) AS bucket_no, count(*) AS row_count,
       count(*) * 16 / sum(count(*)) OVER (PARTITION BY table_name) AS load_factor
FROM hashed GROUP BY table_name, bucket_column, bucket_no
