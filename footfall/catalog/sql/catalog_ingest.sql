-- uses: judged_responses
SELECT strftime(run_at, 'products/products_%Y-%m-%d_%H-%M-%S.json') AS snapshot_name,
       if(json_type(item, '$.id') LIKE '%BIGINT', try_cast(item ->> 'id' AS BIGINT), NULL) AS id,
       if(json_type(item, '$.title') = 'VARCHAR', item ->> 'title', NULL) AS title,
       if(json_type(item, '$.price') <> 'VARCHAR', try_cast(item ->> 'price' AS DOUBLE), NULL)
           AS price,
       if(json_type(item, '$.description') = 'VARCHAR', item ->> 'description', NULL)
           AS description,
       if(json_type(item, '$.category') = 'VARCHAR', item ->> 'category', NULL) AS category,
       if(json_type(item, '$.image') = 'VARCHAR', item ->> 'image', NULL) AS image,
       if(json_type(item, '$.rating.rate') <> 'VARCHAR',
          try_cast(item ->> '$.rating.rate' AS DOUBLE), NULL) AS rating_rate,
       if(json_type(item, '$.rating.count') LIKE '%BIGINT',
          try_cast(item ->> '$.rating.count' AS BIGINT), NULL) AS rating_count
FROM (
    SELECT run_at, unnest(json_extract(doc, '$[*]')) AS item
    FROM judged_responses
    WHERE outcome = 'accepted'
)
