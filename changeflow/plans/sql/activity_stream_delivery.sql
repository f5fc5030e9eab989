-- Each stream record with whether its payload is one strict JSON value.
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
)
SELECT record_id, if(coalesce(reject_reason, 'not_object') = 'not_object', 'Ok', 'ProcessingFailed') AS outcome, payload
FROM judged
