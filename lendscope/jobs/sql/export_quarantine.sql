SELECT export_id, file_name, line_no,
       CASE WHEN line_text = '' THEN 'blank'
            WHEN fields IS NULL THEN 'quoting'
            WHEN names IS NULL THEN 'header'
            WHEN len(fields) <> len(names) THEN 'field_count' END AS reason,
       if(line_text = '', NULL, len(fields))::INTEGER AS field_count,
       line_text
FROM split_texts JOIN export_headers USING (export_id)
WHERE reading = 'single' AND line_text <> header AND reason IS NOT NULL
