SELECT checkout_year,
       sum(if(material_group = 'BOOK', total, 0))::BIGINT AS book,
       sum(if(material_group = 'VIDEODISC', total, 0))::BIGINT AS videodisc,
       sum(if(material_group = 'EBOOK', total, 0))::BIGINT AS ebook,
       sum(if(material_group = 'AUDIOBOOK', total, 0))::BIGINT AS audiobook,
       sum(if(material_group = 'SOUNDDISC', total, 0))::BIGINT AS sounddisc,
       sum(if(material_group = 'VIDEOCASS', total, 0))::BIGINT AS videocass,
       sum(if(material_group = 'SONG', total, 0))::BIGINT AS song,
       sum(if(material_group = 'Other', total, 0))::BIGINT AS other,
       sum(total)::BIGINT AS total_checkouts,
       list(material_group ORDER BY total DESC, material_group)[1] AS leader,
       list(material_group ORDER BY total DESC, material_group)[2] AS runner_up
FROM (SELECT checkout_year, material_group, sum(n) AS total FROM dated_loans GROUP BY ALL)
GROUP BY checkout_year
