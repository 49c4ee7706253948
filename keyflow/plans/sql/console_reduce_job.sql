-- source-topic lines reduced by key: first value, one space for each record, sum of the tags from 2 on
WITH records AS (
  SELECT substr(line, 1, strpos(line, ':') - 1) AS key, substr(line, strpos(line, ':') + 1) AS payload,
         row_number() OVER (ORDER BY line_id) + 1 AS tag
  FROM console_lines WHERE topic = 'source-topic' AND strpos(line, ':') > 0)
SELECT key, arg_min(payload, tag) || repeat(' ', count(*)) || '- ' || sum(tag) AS value FROM records GROUP BY key
