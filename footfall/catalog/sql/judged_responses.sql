SELECT run_at, doc,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(doc) = 0 THEN 'empty'
            ELSE 'accepted' END AS outcome
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM catalog_fetches)
