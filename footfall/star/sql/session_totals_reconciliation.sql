-- uses: session_rows, hit_rows
WITH order_totals AS (
    SELECT session_id, date_id, count(*) AS order_count, sum(micros)::BIGINT AS micros
    FROM (
        SELECT session_id, date_id, max(coalesce(hit.transaction.transactionRevenue, 0)) AS micros
        FROM hit_rows
        WHERE action_type = '6' AND hit.transaction.transactionId IS NOT NULL
        GROUP BY session_id, date_id, hit.transaction.transactionId
    )
    GROUP BY ALL
), checks AS (
    SELECT session_id, date_id,
           unnest(['hits', 'pageviews', 'transactions', 'revenue_micros']) AS measure,
           unnest([totals.hits, totals.pageviews, totals.transactions, totals.transactionRevenue])
               AS said,
           unnest([len(hits), len([1 FOR h IN hits IF h.type = 'PAGE']), order_count, micros])
               AS found
    FROM session_rows LEFT JOIN order_totals USING (session_id, date_id)
    WHERE copy_number = 1
)
SELECT session_id, date_id, measure, coalesce(said, 0) AS stated, coalesce(found, 0) AS derived
FROM checks
WHERE stated <> derived
