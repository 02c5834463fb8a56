-- uses: hit_rows
SELECT *, if(path LIKE '/%', regexp_split_to_array(path, '[/?]')[2], NULL) AS page_section
FROM hit_rows
WHERE hit.type = 'PAGE'
