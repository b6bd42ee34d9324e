SELECT count(*) AS num_material_types FROM (SELECT DISTINCT material_type FROM title_checkouts)
