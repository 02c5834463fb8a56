-- uses: judged_responses
SELECT run_at, outcome, count(*) AS responses,
       sum(if(outcome = 'accepted', json_array_length(doc), 0))::BIGINT AS elements
FROM judged_responses
GROUP BY ALL
