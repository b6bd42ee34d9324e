SELECT material_group, row_number() OVER (PARTITION BY material_group ORDER BY sum(n) DESC, title)::INTEGER AS position,
       title, sum(n)::BIGINT AS total_checkouts, count(*) AS messages
FROM feed_messages
WHERE title IS NOT NULL AND n > 0
GROUP BY material_group, title
QUALIFY position <= 5
