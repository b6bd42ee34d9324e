SELECT checkout_year,
       row_number() OVER (PARTITION BY checkout_year ORDER BY sum(n) DESC, creator_key)::INTEGER AS position,
       creator_key, sum(n)::BIGINT AS total_checkouts, count(DISTINCT title) AS distinct_titles
FROM (
    SELECT *, array_to_string(list_sort(regexp_extract_all(lower(creator), '\pL+')), ' ') AS creator_key
    FROM dated_loans
)
WHERE creator_key <> ''
GROUP BY checkout_year, creator_key
QUALIFY position <= 5
