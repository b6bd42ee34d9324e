SELECT message_id, published_at, material_type, checkout_year, checkout_month, title, n AS checkout_count, lag_months
FROM feed_messages
