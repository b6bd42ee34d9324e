WITH RECURSIVE numbers AS (
    SELECT DISTINCT title, trim(unnest(string_split(isbn, ',')), ' ') AS number
    FROM title_checkouts
    WHERE title IS NOT NULL
), links AS (
    SELECT DISTINCT a.title AS source, b.title AS target
    FROM numbers a JOIN numbers b USING (number)
    WHERE NOT regexp_full_match(number, '0*')
), reached (title, origin) AS (
    SELECT DISTINCT title, title FROM title_checkouts WHERE title IS NOT NULL
    UNION
    SELECT target, origin FROM reached JOIN links ON title = source WHERE origin < target
)
SELECT title, cluster_title, count(*) OVER (PARTITION BY cluster_title) AS cluster_size,
       coalesce(sum(total) OVER (PARTITION BY cluster_title), 0)::BIGINT AS cluster_checkouts
FROM (SELECT title, min(origin) AS cluster_title FROM reached GROUP BY ALL)
JOIN (SELECT title, sum(n) AS total FROM counted GROUP BY ALL) USING (title)
