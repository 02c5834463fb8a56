-- uses: star_keys
SELECT table_name, sum(copies)::BIGINT AS row_count FROM star_keys GROUP BY ALL
