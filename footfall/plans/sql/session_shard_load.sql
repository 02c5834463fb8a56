WITH documents AS (
    SELECT line_id, file_name, if(json_valid(line), line, 'null')::JSON AS doc FROM session_lines
), checked AS (
    SELECT line_id, file_name,
           (doc ->> 'fullVisitorId') || '-' || (doc ->> 'visitId') AS session,
           try_strptime(doc ->> 'date', '%Y%m%d')::DATE AS day,
           coalesce(json_array_length(doc, '$.hits'), 0)::BIGINT AS hits,
           CASE WHEN json_type(doc) <> 'OBJECT' THEN 'malformed'
                WHEN (json_type(doc, '$.fullVisitorId') = 'VARCHAR'
                      AND json_type(doc, '$.visitId') LIKE '%BIGINT'
                      AND try_cast(doc ->> 'visitId' AS BIGINT) IS NOT NULL) IS NOT TRUE
                    THEN 'bad_key'
                WHEN (json_type(doc, '$.date') = 'VARCHAR'
                      AND regexp_full_match(doc ->> 'date', '[0-9]{8}')
                      AND year(day) > 0) IS NOT TRUE
                    THEN 'bad_date'
           END AS reason
    FROM documents
)
SELECT line_id, file_name,
       coalesce(reason, if(line_id = min(line_id) OVER (PARTITION BY reason, session, day),
                           'loaded', 'repeated')) AS status,
       if(reason IS NULL, session, NULL) AS session_id,
       if(reason IS NULL, day, NULL) AS date_id,
       if(reason IS NULL, hits, NULL) AS hit_count
FROM checked
