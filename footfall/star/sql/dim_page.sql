-- uses: page_hits
SELECT path AS page_id, path AS page_path, hit.page.pageTitle AS page_title, hit.page.hostname,
       page_section
FROM page_hits
GROUP BY ALL
