-- uses: all_exported_sessions
SELECT table_name, old.row_count AS rows_before, new.row_count - old.row_count AS rows_added,
       new.row_count AS rows_after
FROM (${star_schema_build}) AS old
JOIN (
    WITH web_sessions AS (SELECT * FROM all_exported_sessions) SELECT * FROM (${star_schema_build})
) AS new USING (table_name)
WHERE table_name LIKE 'dim%'
