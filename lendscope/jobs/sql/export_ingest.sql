SELECT export_id, file_name, line_no, material_type, checkout_year, checkout_month, checkouts,
       n AS checkout_count, title
FROM export_records
