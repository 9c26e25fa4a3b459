-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH typed AS (
  SELECT *, try_strptime(rpad("timestamp", 23, '0') || ' +01:00', '%Y-%m-%d %H:%M:%S.%g %z') AS written_at
  FROM sentiment_log
  WHERE topic IS NOT NULL AND regexp_full_match(sentimentPos, '[0-9]+') AND regexp_full_match(sentimentNeg, '[0-9]+')
    AND regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}')),
valid AS (SELECT topic, sentimentPos, sentimentNeg, "timestamp", try_cast(sentimentPos AS BIGINT) AS pos, try_cast(sentimentNeg AS BIGINT) AS neg, written_at FROM typed WHERE written_at IS NOT NULL AND try_cast(sentimentPos AS BIGINT) IS NOT NULL AND try_cast(sentimentNeg AS BIGINT) IS NOT NULL)
SELECT topic, date_trunc('hour', written_at AT TIME ZONE 'UTC') AS hour, count(*) AS batches, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg
FROM (SELECT DISTINCT topic, sentimentPos, sentimentNeg, "timestamp", pos, neg, written_at FROM valid) GROUP BY ALL
