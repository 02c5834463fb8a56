-- uses: star_keys
SELECT table_name, key_column, sum(copies)::BIGINT AS row_count,
       sum(if(key IS NULL, copies, 0))::BIGINT AS null_key_rows, count(key) AS distinct_keys,
       count(key) FILTER (copies > 1) AS repeated_keys,
       max(if(key IS NULL, 0, copies)) AS max_rows_per_key
FROM star_keys
GROUP BY ALL
