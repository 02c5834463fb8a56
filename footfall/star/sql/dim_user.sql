-- uses: session_rows
SELECT user_id, device.browser, device.operatingSystem AS operating_system,
       device.isMobile AS is_mobile, device.deviceCategory AS device_category,
       geoNetwork.country, geoNetwork.city
FROM session_rows
GROUP BY ALL
