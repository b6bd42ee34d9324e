SELECT export_id, count(*) AS num_records, count(*) FILTER (export_id > first_export) AS repeated_records,
       coalesce(sum(n), 0)::BIGINT AS total_checkouts,
       coalesce(sum(n) FILTER (export_id > first_export), 0)::BIGINT AS repeated_checkouts
FROM (
    SELECT *, min(export_id) OVER (PARTITION BY title, material_type, checkout_year, checkout_month, n) AS first_export
    FROM download_records
)
GROUP BY export_id
