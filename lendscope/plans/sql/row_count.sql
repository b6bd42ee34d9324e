SELECT count(*) AS num_rows FROM title_checkouts
