WITH in_range AS (
    SELECT * FROM counted WHERE checkout_year BETWEEN 2005 AND 2025
), groups (summary, total) AS (
    SELECT 'formats', sum(n) FROM counted GROUP BY material_type
    UNION ALL SELECT 'book_titles', sum(n) FROM counted WHERE material_type = 'BOOK' GROUP BY title
    UNION ALL SELECT 'holidays', sum(n) FROM holiday_rows GROUP BY series_name, checkout_month
    UNION ALL SELECT 'by_year', sum(n) FROM in_range GROUP BY material_group, checkout_year
    UNION ALL SELECT 'by_month', sum(n) FROM in_range GROUP BY material_group, checkout_month
)
SELECT summary_name, count(summary) AS result_rows, coalesce(sum(total), 0)::BIGINT AS total_checkouts
FROM (SELECT unnest(['formats', 'book_titles', 'holidays', 'by_year', 'by_month']) AS summary_name)
LEFT JOIN groups ON summary = summary_name
GROUP BY ALL
