-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH entries AS (
  SELECT list_name, line AS word, CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END AS polarity
  FROM word_lists WHERE line <> '' AND list_name IN ('positive', 'negative')),
lexicon AS (SELECT word, min(polarity)::INTEGER AS polarity FROM entries GROUP BY word),
recs AS (
  SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM topic_log WHERE value IS NOT NULL),
mtoks AS (
  SELECT topic, "partition", "offset", "timestamp", unnest(string_split(CAST(value AS VARCHAR), ' ')) AS tok FROM recs),
mhits AS (
  SELECT m.topic, m."partition", m."offset", l.polarity FROM mtoks m JOIN lexicon l ON regexp_replace(lower(replace(try(decode(CAST(m.tok AS BLOB))), 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') = l.word),
mscores AS (
  SELECT r.topic, r."partition", r."offset", date_trunc('hour', r."timestamp" AT TIME ZONE 'UTC') AS batch_start,
         count(h.polarity) FILTER (WHERE h.polarity = 1) AS pos, count(h.polarity) FILTER (WHERE h.polarity = -1) AS neg
  FROM recs r LEFT JOIN mhits h USING (topic, "partition", "offset") GROUP BY ALL)
SELECT batch_start, topic, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg FROM mscores GROUP BY batch_start, topic
