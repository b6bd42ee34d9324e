SELECT export_id, file_name, line_no, material_type, checkout_year, checkout_month, n AS checkout_count, title,
       min(export_id) OVER same_key AS first_export_id
FROM download_records
WINDOW same_key AS (PARTITION BY title, material_type, checkout_year, checkout_month)
QUALIFY export_id = max(export_id) OVER same_key
