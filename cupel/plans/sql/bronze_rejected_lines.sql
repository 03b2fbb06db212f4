-- uses: checked_extract_lines
SELECT table_name, file_name, line_text, reason FROM checked_extract_lines WHERE reason IS NOT NULL
