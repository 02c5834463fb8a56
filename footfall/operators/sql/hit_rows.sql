-- uses: session_rows
SELECT *, hit.eCommerceAction.action_type AS action_type, hit.page.pagePath AS path
FROM (
    SELECT * EXCLUDE (hits), unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_index
    FROM session_rows
)
