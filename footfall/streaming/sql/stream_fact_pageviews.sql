WITH delivered AS (SELECT DISTINCT * FROM web_sessions)
SELECT * FROM (WITH web_sessions AS (SELECT * FROM delivered) SELECT * FROM (${fact_pageviews}))
