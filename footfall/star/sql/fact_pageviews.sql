-- uses: page_hits
SELECT md5(session_id || '-' || hit.hitNumber) AS pageview_id, session_id, user_id, date_id,
       path AS page_id, hit.type AS hit_type, hit.hitNumber AS hit_number, hit.time AS hit_time,
       hit.page.pageTitle AS page_title, hit.isEntrance AS is_entrance, hit.isExit AS is_exit,
       hit.page.searchKeyword AS search_keyword
FROM page_hits
