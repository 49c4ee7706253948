-- the ten keys with the most records per topic
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM topic_records WHERE key IS NOT NULL),
c AS (SELECT topic, key, count(*) AS records FROM r GROUP BY topic, key),
t AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank,
             records::DOUBLE / sum(records) OVER (PARTITION BY topic) AS share FROM c)
SELECT topic, rank::INTEGER AS rank, key, records, share FROM t WHERE rank <= 10
