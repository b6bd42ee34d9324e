SELECT series_name, checkout_month, sum(n)::BIGINT AS total_checkouts,
       sum(count(*)) OVER (PARTITION BY series_name)::BIGINT AS series_rows
FROM export_records JOIN holidays ON contains(title, phrase)
WHERE material_type IN ('BOOK', 'VIDEODISC')
GROUP BY series_name, checkout_month
