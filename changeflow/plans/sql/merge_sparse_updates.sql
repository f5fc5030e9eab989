-- The customers after replaying each id's changes one by one, updates setting only what they carry.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp, seq) AS step FROM bronze_customers
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
),
replay AS (
    SELECT id, step, cdc_operation <> 'DELETE' AS present, cdc_timestamp AS changed_at,
           full_name, address, phone, email, registration_datetime
    FROM numbered WHERE step = 1
    UNION ALL
    SELECT c.id, c.step, c.cdc_operation <> 'DELETE', c.cdc_timestamp,
           coalesce(c.full_name, if(r.present AND c.cdc_operation = 'UPDATE', r.full_name, NULL)),
           coalesce(c.address, if(r.present AND c.cdc_operation = 'UPDATE', r.address, NULL)),
           coalesce(c.phone, if(r.present AND c.cdc_operation = 'UPDATE', r.phone, NULL)),
           coalesce(c.email, if(r.present AND c.cdc_operation = 'UPDATE', r.email, NULL)),
           coalesce(c.registration_datetime, if(r.present AND c.cdc_operation = 'UPDATE', r.registration_datetime, NULL))
    FROM replay AS r JOIN numbered AS c ON c.id = r.id AND c.step = r.step + 1
)
SELECT id, full_name, address, phone, email, registration_datetime, changed_at FROM replay
QUALIFY step = max(step) OVER (PARTITION BY id) AND present
