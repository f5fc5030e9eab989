-- Each distinct stream record as a typed activity row, or with the reason why it is none.
WITH decoded AS (
    SELECT *, regexp_full_match(payload, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') AS is_base64,
           if(is_base64, try(decode(from_base64(payload))), NULL) AS content
    FROM activity_stream
),
judged AS (
    -- DuckDB's parser also takes trailing commas, NaN and Infinity, so those are looked for outside strings.
    SELECT *, CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN NOT is_base64 THEN 'bad_base64'
        WHEN content IS NULL THEN 'bad_utf8'
        WHEN NOT json_valid(content)
            OR regexp_matches(regexp_replace(content, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN 'bad_json'
        WHEN NOT regexp_matches(content, '^\s*\{') THEN 'not_object'
    END AS reject_reason
    FROM decoded
),
objects AS (
    -- A map of the members in which the last one of a name counts.
    SELECT *, if(reject_reason IS NULL, content, '{}') AS document,
           list_reverse(json_keys(document)) AS names, list_reverse(json_extract(document, '$.*')) AS items,
           map_from_entries([(name, items[list_position(names, name)]) FOR name IN list_distinct(names)]) AS members
    FROM judged
),
parsed AS (
    SELECT record_id, arrival_timestamp, reject_reason,
           if(json_type(members['id']) LIKE '%BIGINT', TRY_CAST(members['id'] AS BIGINT), NULL) AS id,
           if(json_type(members['account_number']) = 'VARCHAR', members['account_number'] ->> '$', NULL)
               AS account_number,
           if(json_type(members['customer_id']) LIKE '%BIGINT', TRY_CAST(members['customer_id'] AS BIGINT), NULL)
               AS customer_id,
           if(json_type(members['activity_type']) = 'VARCHAR', members['activity_type'] ->> '$', NULL)
               AS activity_type,
           if(regexp_full_match(members['activity_timestamp'] ->> '$',
                                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?Z'),
              TRY_CAST(members['activity_timestamp'] ->> '$' AS TIMESTAMP), NULL) AS activity_timestamp,
           if(json_type(members['description']) = 'VARCHAR', members['description'] ->> '$', NULL) AS description
    FROM objects
)
SELECT DISTINCT * EXCLUDE (arrival_timestamp) FROM parsed
