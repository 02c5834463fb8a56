-- uses: corrected_sessions
WITH web_sessions AS (SELECT * FROM corrected_sessions) SELECT * FROM (${fact_pageviews})
