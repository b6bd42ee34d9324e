SELECT min(checkout_year) AS min_year, max(checkout_year) AS max_year FROM title_checkouts
