-- uses: checked_lines
SELECT log_file, line_no, value, reason
FROM log_lines JOIN checked_lines ON line = value
WHERE reason IS NOT NULL
