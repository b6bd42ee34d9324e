SELECT checkout_type, published_at::DATE AS published_on, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (lag_months >= 2) AS late_messages, count(*) FILTER (n IS NULL) AS unreadable_messages,
       coalesce(sum(n), 0)::BIGINT AS total_checkouts
FROM feed_messages JOIN (SELECT message_id, count(*) AS copies FROM checkout_feed GROUP BY ALL) USING (message_id)
GROUP BY ALL
