SELECT concat_ws(',', if(grouping(country) = 0, 'country', NULL),
                 if(grouping(device) = 0, 'device', NULL),
                 if(grouping(channel) = 0, 'channel', NULL)) AS grouped_by,
       country, device, channel, count(*) AS users, count(first_page_view_at) AS viewers,
       count(first_signup_at) AS signups, count(first_purchase_at) AS purchasers
FROM (${user_journey}) LEFT JOIN user_profiles USING (user_id)
GROUP BY CUBE (country, device, channel) HAVING count(*) > 0
