SELECT checkout_year, checkout_month, material_group, sum(n)::BIGINT AS total_checkouts,
       sum(if(message_id IS NULL, 0, n))::BIGINT AS feed_checkouts,
       sum(n) / sum(sum(n)) OVER (PARTITION BY checkout_year, checkout_month) AS share
FROM (SELECT * FROM counted UNION ALL BY NAME SELECT * FROM feed_messages)
WHERE checkout_year IS NOT NULL AND checkout_month BETWEEN 1 AND 12 AND n > 0
GROUP BY checkout_year, checkout_month, material_group
