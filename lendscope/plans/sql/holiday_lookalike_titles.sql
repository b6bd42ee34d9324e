WITH series_months AS (
    SELECT series_name, phrase, checkout_month, sum(n) AS total,
           sum(sum(n) * sum(n)) OVER (PARTITION BY series_name) AS squares
    FROM titled_loans JOIN holidays ON contains(title, phrase)
    WHERE material_type IN ('BOOK', 'VIDEODISC')
    GROUP BY series_name, phrase, checkout_month
), title_months AS (
    SELECT title, checkout_month, sum(n) AS total, sum(sum(n) * sum(n)) OVER (PARTITION BY title) AS squares,
           sum(sum(n)) OVER (PARTITION BY title)::BIGINT AS total_checkouts
    FROM titled_loans
    WHERE title IN (SELECT title FROM titled_loans GROUP BY title HAVING count(DISTINCT checkout_year) >= 3)
    GROUP BY title, checkout_month
)
SELECT series_name, title, sum(s.total * t.total) / sqrt(s.squares::DOUBLE * t.squares) AS similarity, total_checkouts
FROM series_months s JOIN title_months t USING (checkout_month)
WHERE NOT contains(title, phrase)
GROUP BY series_name, title, total_checkouts, s.squares, t.squares
HAVING similarity >= 0.9
