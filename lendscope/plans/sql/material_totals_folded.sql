WITH bars AS (
    SELECT material_type, sum(n)::BIGINT AS total_checkouts
    FROM counted
    WHERE material_type IN ('BOOK', 'AUDIOBOOK', 'SOUNDDISC', 'SONG', 'VIDEODISC', 'EBOOK', 'VIDEOCASS', 'MAGAZINE')
    GROUP BY ALL
)
SELECT *, format('{:,}', total_checkouts) AS total_label,
       row_number() OVER (ORDER BY total_checkouts DESC NULLS LAST, material_type)::INTEGER AS position
FROM (
    SELECT * FROM bars
    UNION ALL
    SELECT 'OTHER', (coalesce(sum(n), 0) - (SELECT coalesce(sum(total_checkouts), 0) FROM bars))::BIGINT FROM counted
)
