-- The customers that shared emails and phones connect, found by passing each id along all links.
WITH RECURSIVE contacts AS (
    SELECT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM bronze_customers WHERE contains(email, '@')
    UNION
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM bronze_customers WHERE length(contact) >= 7
),
spokes AS (
    SELECT id, min(id) OVER (PARTITION BY contact) AS hub FROM contacts WHERE id IS NOT NULL
),
links AS (
    SELECT id, hub AS other FROM spokes UNION SELECT hub, id FROM spokes
),
reached AS (
    SELECT DISTINCT id, id AS origin FROM bronze_customers WHERE id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
