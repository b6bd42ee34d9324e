WITH books AS (
    SELECT * FROM export_records WHERE material_type = 'BOOK'
), folded AS (
    SELECT if(material_type IN ('BOOK', 'AUDIOBOOK', 'SOUNDDISC', 'SONG', 'VIDEODISC', 'EBOOK', 'VIDEOCASS',
                                'MAGAZINE'), material_type, 'OTHER') AS bar, n
    FROM export_records
    UNION ALL
    SELECT 'OTHER', 0
), placeholders AS (
    SELECT coalesce(sum(n) FILTER (title = '<Unknown Title>' OR starts_with(title, 'Uncataloged')), 0) AS part,
           sum(n) AS whole
    FROM export_records
), figures (section, item, amount) AS (
    SELECT 'overview', 'rows', count(*) FROM export_records
    UNION ALL SELECT 'overview', 'min_year', min(checkout_year) FROM export_records
    UNION ALL SELECT 'overview', 'max_year', max(checkout_year) FROM export_records
    UNION ALL SELECT 'overview', 'formats', count(DISTINCT [material_type]) FROM export_records
    UNION ALL SELECT 'book_range', 'min', min(n) FROM books
    UNION ALL SELECT 'book_range', 'max', max(n) FROM books
    UNION ALL (
        SELECT 'top_books', title, sum(n) FROM books GROUP BY title ORDER BY 3 DESC NULLS LAST, 2 NULLS LAST LIMIT 5
    )
    UNION ALL SELECT 'formats', material_type, sum(n) FROM export_records GROUP BY material_type
    UNION ALL SELECT 'folded', bar, sum(n) FROM folded GROUP BY bar
    UNION ALL SELECT 'uncataloged', 'checkouts', part FROM placeholders
    UNION ALL SELECT 'uncataloged', 'total', whole FROM placeholders
    UNION ALL
    SELECT 'uncataloged', 'basis_points',
           sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0))
    FROM placeholders
)
SELECT section, item, amount::BIGINT AS amount FROM figures
