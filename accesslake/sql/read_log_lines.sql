-- Non-blank raw lines with their host; repeated rows stay repeated.
SELECT line_no, host, line FROM log_lines WHERE regexp_matches(line, '\S')
