-- uses: session_rows
SELECT DISTINCT year_month, user_id FROM session_rows WHERE date_id >= DATE '2024-04-20'
