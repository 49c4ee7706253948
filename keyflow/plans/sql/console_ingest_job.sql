-- console lines split at the first separator; lines without one give no row
SELECT line_id, topic, substr(line, 1, strpos(line, ':') - 1) AS key, substr(line, strpos(line, ':') + 1) AS value
FROM console_lines WHERE strpos(line, ':') > 0
