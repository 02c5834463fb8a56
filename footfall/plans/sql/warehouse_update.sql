-- uses: dimensions_incremental_load, corrected_sessions
SELECT table_name, rows_after AS row_count FROM dimensions_incremental_load
UNION ALL
SELECT *
FROM (WITH web_sessions AS (SELECT * FROM corrected_sessions) SELECT * FROM (${star_schema_build}))
WHERE table_name LIKE 'fact%'
