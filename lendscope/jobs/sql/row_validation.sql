SELECT material_type, checkout_year, checkout_month, checkouts, title,
       concat_ws(',',
           CASE WHEN material_type IS NULL OR replace(material_type, ' ', '') = '' THEN 'format' END,
           CASE WHEN checkout_year IS NULL OR checkout_year NOT BETWEEN 2005 AND 2025 THEN 'year' END,
           CASE WHEN checkout_month IS NULL OR checkout_month NOT BETWEEN 1 AND 12 THEN 'month' END,
           CASE WHEN n IS NULL OR n < 0 THEN 'count' END,
           CASE WHEN title IS NULL OR replace(title, ' ', '') = '' THEN 'title' END) AS faults
FROM counted
WHERE faults <> ''
