-- Each hour's number of changes against the median of its table and hour of day.
WITH changes AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bank_accounts' AS table_name, * FROM bronze_bank_accounts
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM bronze_transactions
    UNION ALL BY NAME SELECT 'activity_log' AS table_name, * FROM bronze_activity_log
),
counted AS (
    SELECT table_name, date_trunc('hour', cdc_timestamp) AS hour_start, count(*) AS found
    FROM changes WHERE file_name LIKE '2%' AND cdc_timestamp IS NOT NULL GROUP BY ALL
),
hours AS (
    SELECT table_name, midnight + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT table_name, date_trunc('day', hour_start) AS midnight FROM counted)
),
medians AS (
    SELECT table_name, hour_start, coalesce(found, 0) AS change_count,
           median(change_count) OVER (PARTITION BY table_name, hour(hour_start)) AS expected_count
    FROM hours LEFT JOIN counted USING (table_name, hour_start)
),
spreads AS (
    SELECT *, median(abs(change_count - expected_count)) OVER (PARTITION BY table_name, hour(hour_start)) AS spread
    FROM medians
)
SELECT *, (change_count - expected_count) / greatest(1.4826 * spread, sqrt(expected_count), 1) AS score,
       abs(score) > 3.5 AS unusual
FROM spreads
