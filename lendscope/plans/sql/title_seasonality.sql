SELECT series_name, checkout_month, sum(n)::BIGINT AS total_checkouts FROM holiday_rows GROUP BY ALL
