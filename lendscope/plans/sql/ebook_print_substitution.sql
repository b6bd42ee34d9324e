WITH work_loans AS (
    SELECT *, min(month_start) FILTER (material_type = 'EBOOK') OVER (PARTITION BY work_name) AS ebook_month
    FROM titled_loans JOIN work_names USING (title)
), works AS (
    SELECT work_name, ebook_month,
           sum(if(material_type = 'BOOK' AND since BETWEEN -12 AND -1, n, 0))::BIGINT AS book_before,
           sum(if(material_type = 'BOOK' AND since BETWEEN 0 AND 11, n, 0))::BIGINT AS book_after,
           sum(if(material_type = 'EBOOK' AND since BETWEEN 0 AND 11, n, 0))::BIGINT AS ebook_after
    FROM (SELECT *, date_diff('month', ebook_month, month_start) AS since FROM work_loans)
    GROUP BY ALL
), all_print AS (
    SELECT ebook_month,
           sum(if(date_diff('month', ebook_month, month_start) BETWEEN -12 AND -1, total, 0)) AS all_before,
           sum(if(date_diff('month', ebook_month, month_start) BETWEEN 0 AND 11, total, 0)) AS all_after
    FROM (SELECT DISTINCT ebook_month FROM works)
    CROSS JOIN (SELECT month_start, sum(n) AS total FROM titled_loans WHERE material_type = 'BOOK' GROUP BY ALL)
    GROUP BY ALL
)
SELECT works.*, book_before * all_after / all_before AS expected_book_after
FROM works JOIN all_print USING (ebook_month)
WHERE book_before > 0
  AND ebook_month - INTERVAL 12 MONTH >= (SELECT min(month_start) FROM titled_loans)
  AND ebook_month + INTERVAL 11 MONTH <= (SELECT max(month_start) FROM titled_loans)
