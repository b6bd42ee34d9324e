SELECT nullif(material_type, '') AS material_type, checkout_year, checkout_month,
       nullif(COLUMNS(* EXCLUDE (material_type, checkout_year, checkout_month)), '')
FROM title_checkouts
