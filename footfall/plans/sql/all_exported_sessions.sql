SELECT * FROM web_sessions
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, exported_at) FROM session_updates
