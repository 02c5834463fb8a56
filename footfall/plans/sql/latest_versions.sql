SELECT * EXCLUDE (update_id, exported_at)
FROM session_updates
QUALIFY row_number() OVER (
    PARTITION BY fullVisitorId, visitId, date ORDER BY exported_at DESC, update_id DESC
) = 1
