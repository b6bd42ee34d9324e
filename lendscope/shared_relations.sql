-- Relations on which the SQL definitions of the queries build (DuckDB dialect).
WITH RECURSIVE
-- The checkout table and the loans booked without a title, with each row's count and format group.
all_counted AS (
    SELECT *,
           TRY_CAST(regexp_extract(replace(checkouts, ',', ''),
                                   '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS n,
           CASE WHEN material_type IN ('BOOK', 'VIDEODISC', 'EBOOK', 'AUDIOBOOK', 'SOUNDDISC', 'VIDEOCASS', 'SONG')
                THEN material_type ELSE 'Other' END AS material_group
    FROM (SELECT *, false AS is_untitled FROM title_checkouts UNION ALL BY NAME
          SELECT *, true AS is_untitled FROM untitled_checkouts)
),
counted AS (SELECT * EXCLUDE (is_untitled) FROM all_counted WHERE NOT is_untitled),
-- Rows with a positive count in a real month of the reporting years.
dated_loans AS (
    SELECT *, try(make_date(checkout_year, checkout_month, 1)) AS month_start
    FROM counted
    WHERE checkout_year BETWEEN 2005 AND 2025 AND checkout_month BETWEEN 1 AND 12 AND n > 0
),
titled_loans AS (SELECT * FROM dated_loans WHERE title IS NOT NULL),
-- Every format group's total in every month from the first to the last.
monthly_series AS (
    SELECT material_group, month_start, coalesce(sum(n), 0)::BIGINT AS total_checkouts
    FROM (SELECT DISTINCT material_group FROM dated_loans)
    CROSS JOIN (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM dated_loans
    )
    LEFT JOIN dated_loans USING (material_group, month_start)
    GROUP BY ALL
),
work_names AS (
    SELECT DISTINCT title,
           trim(regexp_replace(lower(regexp_extract(title, '^[^/:(\[]*')), '[^\pL\pN]+', ' ', 'g')) AS work_name
    FROM title_checkouts
    WHERE work_name <> ''
),
group_labels (material_group, display_label) AS (
    VALUES ('BOOK', 'Book'), ('VIDEODISC', 'DVD'), ('EBOOK', 'E-Book'), ('AUDIOBOOK', 'Audiobook'),
           ('SOUNDDISC', 'CD'), ('VIDEOCASS', 'VHS'), ('SONG', 'Song'), ('Other', 'Other')
),
holidays (series_name, phrase) AS (
    VALUES ('christmas', 'A Charlie Brown Christmas'), ('halloween', 'It''s the Great Pumpkin, Charlie Brown')
),
holiday_rows AS (
    SELECT * FROM counted JOIN holidays ON contains(title, phrase) WHERE material_type IN ('BOOK', 'VIDEODISC')
),
-- The watched series of every title and format in the checkout table or the feed.
watched AS (
    SELECT DISTINCT series_name, title AS watched_title, material_type AS watched_format
    FROM (SELECT title, material_type FROM title_checkouts UNION SELECT title, material_type FROM checkout_feed)
    JOIN title_watchlist
      ON phrase <> ''
     AND (formats IS NULL OR list_contains(formats, material_type))
     AND CASE match_kind WHEN 'contains' THEN contains(title, phrase)
                         WHEN 'prefix' THEN starts_with(title, phrase)
                         WHEN 'equals' THEN title = phrase END
),
feed_messages AS (
    SELECT DISTINCT *,
           TRY_CAST(regexp_extract(replace(checkouts, ',', ''),
                                   '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS n,
           CASE WHEN material_type IN ('BOOK', 'VIDEODISC', 'EBOOK', 'AUDIOBOOK', 'SOUNDDISC', 'VIDEOCASS', 'SONG')
                THEN material_type ELSE 'Other' END AS material_group,
           CASE WHEN checkout_month BETWEEN 1 AND 12
                THEN (year(published_at) - checkout_year) * 12 + month(published_at) - checkout_month END AS lag_months
    FROM checkout_feed
),
known_revisions AS (
    SELECT DISTINCT *,
           TRY_CAST(regexp_extract(replace(checkouts, ',', ''),
                                   '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS n
    FROM checkout_revisions
    WHERE change_kind IN ('upsert', 'delete')
),
last_revisions AS (
    SELECT *, count(*) OVER same_key AS revisions
    FROM known_revisions
    WINDOW same_key AS (PARTITION BY title, material_type, checkout_year, checkout_month)
    QUALIFY row_number() OVER (same_key ORDER BY revised_at DESC, revision_id DESC) = 1
),
-- Export text in two readings: line by line, and with lines joined until their file's quotes are even.
-- The repeated downloads are read line by line.
export_texts AS (
    SELECT 'single' AS reading, export_id, file_name, line_no, 1::BIGINT AS line_count, line_text FROM export_lines
    UNION ALL
    SELECT 'download', export_id, file_name, line_no, 1, line_text FROM download_lines
    UNION ALL
    SELECT 'joined', export_id, file_name, min(line_no), count(*), string_agg(line_text, chr(10) ORDER BY line_no)
    FROM (
        SELECT *, count_if(quotes_before % 2 = 0) OVER (PARTITION BY export_id, file_name ORDER BY line_no) AS record
        FROM (
            SELECT *, sum(quotes) OVER (PARTITION BY export_id, file_name ORDER BY line_no) - quotes AS quotes_before
            FROM (SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes FROM export_lines)
        )
    )
    GROUP BY export_id, file_name, record
),
split_texts AS (
    SELECT *,
           CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))*') THEN [
               CASE WHEN starts_with(field, ',"') THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
               FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)')
           ] END AS fields
    FROM export_texts
),
all_headers AS (
    SELECT reading = 'download' AS is_download, export_id, line_text AS header, fields AS names
    FROM split_texts
    WHERE reading <> 'joined'
    QUALIFY row_number() OVER (PARTITION BY reading, export_id ORDER BY file_name, line_no) = 1
),
export_headers AS (SELECT export_id, header, names FROM all_headers WHERE NOT is_download),
read_records AS (
    SELECT *,
           TRY_CAST(regexp_extract(year_text,
                                   '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS checkout_year,
           TRY_CAST(regexp_extract(month_text,
                                   '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS checkout_month,
           TRY_CAST(regexp_extract(replace(checkouts, ',', ''),
                                   '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS n,
           CASE WHEN material_type IN ('BOOK', 'VIDEODISC', 'EBOOK', 'AUDIOBOOK', 'SOUNDDISC', 'VIDEOCASS', 'SONG')
                THEN material_type ELSE 'Other' END AS material_group
    FROM (
        SELECT *,
               nullif(fields[list_position(names, 'MaterialType')], '') AS material_type,
               fields[list_position(names, 'CheckoutYear')] AS year_text,
               fields[list_position(names, 'CheckoutMonth')] AS month_text,
               nullif(fields[list_position(names, 'Checkouts')], '') AS checkouts,
               nullif(fields[list_position(names, 'Title')], '') AS title
        FROM (SELECT *, reading = 'download' AS is_download FROM split_texts)
        JOIN all_headers USING (is_download, export_id)
        WHERE line_text NOT IN ('', header) AND len(fields) = len(names)
    )
),
download_records AS (SELECT * FROM read_records WHERE reading = 'download'),
export_records AS (SELECT * FROM read_records WHERE reading = 'single')
