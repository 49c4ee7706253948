-- every landed row with its quarantine reason, null when clean
WITH r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy FROM topic_records)
SELECT topic, "partition", "offset",
       CASE WHEN copy > 1 THEN 'duplicate_row'
            WHEN key IS NULL THEN 'null_key'
            WHEN try(decode(key)) IS NULL OR (value IS NOT NULL AND try(decode(value)) IS NULL) THEN 'invalid_utf8'
            WHEN coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) > 1048576 THEN 'oversized' END AS reason
FROM r
