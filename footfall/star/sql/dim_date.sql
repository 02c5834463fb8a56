-- uses: session_rows
SELECT date_id, date_id AS full_date, year(date_id) AS year, month(date_id) AS month,
       day(date_id) AS day, dayname(date_id) AS day_of_week, quarter(date_id) AS quarter
FROM session_rows
GROUP BY date_id
