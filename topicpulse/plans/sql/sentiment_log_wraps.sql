-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
SELECT topic, "timestamp", field, raw, raw + 4294967296 AS corrected FROM (
  SELECT topic, "timestamp", 'sentimentPos' AS field, try_cast(sentimentPos AS BIGINT) AS raw FROM sentiment_log WHERE regexp_full_match(sentimentPos, '-[0-9]+')
  UNION ALL
  SELECT topic, "timestamp", 'sentimentNeg', try_cast(sentimentNeg AS BIGINT) FROM sentiment_log WHERE regexp_full_match(sentimentNeg, '-[0-9]+'))
WHERE raw < 0
