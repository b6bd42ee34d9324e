SELECT work_name, count(DISTINCT title) AS title_variants,
       sum(if(material_type = 'BOOK', n, 0))::BIGINT AS book_checkouts,
       sum(if(material_type = 'EBOOK', n, 0))::BIGINT AS ebook_checkouts,
       sum(if(material_type = 'AUDIOBOOK', n, 0))::BIGINT AS audiobook_checkouts,
       sum(if(material_type IN ('BOOK', 'EBOOK', 'AUDIOBOOK'), 0, n))::BIGINT AS other_checkouts,
       sum(n)::BIGINT AS total_checkouts
FROM counted JOIN work_names USING (title)
WHERE n > 0
GROUP BY work_name
