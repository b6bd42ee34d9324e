SELECT export_id, file_name, count(*) AS total_lines, count(*) FILTER (l.line_text = h.header) AS header_lines,
       count(r.line_text) AS record_lines, total_lines - header_lines - record_lines AS rejected_lines,
       coalesce(sum(n), 0)::BIGINT AS total_checkouts
FROM export_lines l
JOIN export_headers h USING (export_id)
LEFT JOIN export_records r USING (export_id, file_name, line_no)
GROUP BY export_id, file_name
