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
  FROM recs r LEFT JOIN mhits h USING (topic, "partition", "offset") GROUP BY ALL),
typed AS (
  SELECT *, try_strptime(rpad("timestamp", 23, '0') || ' +01:00', '%Y-%m-%d %H:%M:%S.%g %z') AS written_at
  FROM sentiment_log
  WHERE topic IS NOT NULL AND regexp_full_match(sentimentPos, '[0-9]+') AND regexp_full_match(sentimentNeg, '[0-9]+')
    AND regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}')),
valid AS (SELECT topic, sentimentPos, sentimentNeg, "timestamp", try_cast(sentimentPos AS BIGINT) AS pos, try_cast(sentimentNeg AS BIGINT) AS neg, written_at FROM typed WHERE written_at IS NOT NULL AND try_cast(sentimentPos AS BIGINT) IS NOT NULL AND try_cast(sentimentNeg AS BIGINT) IS NOT NULL),
log_side AS (SELECT batch_start, topic, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg FROM mscores GROUP BY batch_start, topic),
sink_side AS (SELECT topic, date_trunc('hour', written_at AT TIME ZONE 'UTC') AS hour, count(*) AS batches, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg
FROM (SELECT DISTINCT topic, sentimentPos, sentimentNeg, "timestamp", pos, neg, written_at FROM valid) GROUP BY ALL)
SELECT coalesce(l.topic, s.topic) AS topic, coalesce(l.batch_start, s.hour) AS hour, l.pos AS log_pos, l.neg AS log_neg, s.pos AS sink_pos, s.neg AS sink_neg,
  CASE WHEN s.topic IS NULL THEN 'missing' WHEN l.topic IS NULL THEN 'extra' WHEN l.pos = s.pos AND l.neg = s.neg THEN 'equal' ELSE 'different' END AS status
FROM log_side l FULL JOIN sink_side s ON l.topic = s.topic AND l.batch_start = s.hour
