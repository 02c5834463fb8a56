-- uses: session_rows
WITH profiles AS (
    SELECT user_id, visitStartTime,
           row_number() OVER (PARTITION BY user_id ORDER BY visitStartTime, visitId, date) AS place,
           {browser: device.browser, operating_system: device.operatingSystem,
            is_mobile: device.isMobile, device_category: device.deviceCategory,
            country: geoNetwork.country, city: geoNetwork.city} AS profile
    FROM session_rows
    WHERE copy_number = 1
), runs AS (
    SELECT user_id, profile, min(place) AS first_place, count(*) AS size,
           make_timestamp(min(visitStartTime) * 1000000) AS valid_from
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY user_id, profile ORDER BY place) AS island
        FROM profiles
    )
    GROUP BY user_id, profile, island
)
SELECT user_id, row_number() OVER timeline AS version, profile.*, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current,
       size AS session_rows
FROM runs
WINDOW timeline AS (PARTITION BY user_id ORDER BY first_place)
