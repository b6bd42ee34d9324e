SELECT export_id, file_name, line_no, line_count, material_type, checkout_year, checkout_month,
       n AS checkout_count, title
FROM read_records
WHERE reading = 'joined'
