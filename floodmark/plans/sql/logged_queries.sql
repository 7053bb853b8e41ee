-- The queries of the logs, with their file and site.
-- uses: parsed_lines
SELECT log_file, site, parsed_lines.* EXCLUDE (line)
FROM log_lines JOIN parsed_lines ON line = value
