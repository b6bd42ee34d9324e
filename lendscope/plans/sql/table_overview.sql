SELECT count(*) AS num_rows, min(checkout_year) AS min_year, max(checkout_year) AS max_year,
       count(DISTINCT [material_type]) AS num_material_types
FROM title_checkouts
