SELECT min(checkouts) AS min_text, max(checkouts) AS max_text, min(n) AS min_checkouts, max(n) AS max_checkouts
FROM counted
WHERE material_type = 'BOOK'
