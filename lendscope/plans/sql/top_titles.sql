SELECT row_number() OVER (ORDER BY sum(n) DESC NULLS LAST, title NULLS LAST)::INTEGER AS position,
       title, sum(n)::BIGINT AS total_checkouts
FROM counted
WHERE material_type = 'BOOK'
GROUP BY title
QUALIFY position <= 5
