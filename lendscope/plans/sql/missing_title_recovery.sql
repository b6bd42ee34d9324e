WITH flagged AS (
    SELECT *,
           coalesce(trim(title, ' ') <> '' AND title <> '<Unknown Title>' AND NOT starts_with(title, 'Uncataloged'),
                    false) AS has_title,
           list_distinct([trim(entry, ' ') FOR entry IN string_split(isbn, ',')
                          IF NOT regexp_full_match(entry, ' *0* *')]) AS numbers
    FROM all_counted
), owners AS (
    SELECT number, title, count(*) / sum(count(*)) OVER (PARTITION BY number) AS confidence
    FROM (SELECT title, unnest(numbers) AS number FROM flagged WHERE has_title)
    GROUP BY number, title
), orphans AS (
    SELECT isbn, count(*) AS num_rows, coalesce(sum(n), 0)::BIGINT AS total_checkouts, unnest(numbers) AS number
    FROM flagged
    WHERE NOT has_title
    GROUP BY isbn, numbers
)
SELECT isbn, num_rows, total_checkouts, title AS recovered_title, confidence
FROM orphans LEFT JOIN owners USING (number)
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY confidence DESC NULLS LAST, title) = 1
