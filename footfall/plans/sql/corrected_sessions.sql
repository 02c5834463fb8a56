-- uses: latest_versions
SELECT * FROM web_sessions ANTI JOIN latest_versions USING (fullVisitorId, visitId, date)
UNION ALL BY NAME
SELECT * FROM latest_versions
