SELECT file_id,
       arg_min(file_name, line_no) AS file_name,
       arg_min(l.feed, line_no) AS feed,
       count(*) AS lines_stored,
       sum(length(line_text))::BIGINT AS characters_stored,
       if(arg_min(l.feed, line_no) = 'finance', 1, 2) AS completed_loads
FROM landed_lines l
GROUP BY file_id
