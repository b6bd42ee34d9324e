SELECT title, position, total_checkouts, cumulative_checkouts, cumulative_checkouts / whole AS cumulative_share,
       CASE WHEN cumulative_checkouts - total_checkouts < 0.80 * whole THEN 'A'
            WHEN cumulative_checkouts - total_checkouts < 0.95 * whole THEN 'B'
            ELSE 'C' END AS tier
FROM (
    SELECT title, row_number() OVER ranking AS position, sum(n)::BIGINT AS total_checkouts,
           sum(sum(n)) OVER ranking::BIGINT AS cumulative_checkouts, sum(sum(n)) OVER ()::BIGINT AS whole
    FROM counted
    WHERE title IS NOT NULL AND n > 0
    GROUP BY title
    WINDOW ranking AS (ORDER BY sum(n) DESC, title)
)
