-- producer-topic keys read as 8-byte big-endian longs
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key
           FROM topic_records WHERE timestamp_type = 1 AND key IS NOT NULL)
SELECT topic, "partition", "offset", key,
       CASE WHEN octet_length(key) = 8 THEN ('0x' || hex(key))::UBIGINT::BIGINT END AS key_long,
       CASE WHEN octet_length(key) = 8 THEN 'ok' ELSE 'bad_length' END AS status
FROM r
