WITH items AS (
    SELECT title, material_type, regexp_extract_all(lower(title), '[\pL\pN]+') AS words, sum(coalesce(n, 0)) AS total
    FROM counted
    GROUP BY title, material_type
), searches AS (
    SELECT *, regexp_extract_all(lower(phrase), '[\pL\pN]+') AS wanted FROM title_watchlist WHERE len(wanted) > 0
)
SELECT rule_id, title, sum(total)::BIGINT AS total_checkouts,
       row_number() OVER (PARTITION BY rule_id ORDER BY sum(total) DESC, title) AS position,
       contains(title, phrase) AS is_literal
FROM items JOIN searches ON list_has_all(words, wanted) AND (formats IS NULL OR list_contains(formats, material_type))
GROUP BY rule_id, title, phrase
