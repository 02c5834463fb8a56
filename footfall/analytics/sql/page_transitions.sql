-- uses: page_steps
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT user_id) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM page_steps
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
