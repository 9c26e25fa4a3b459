-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
SELECT DISTINCT topic, "partition", "offset",
  CASE WHEN value IS NULL THEN 'null' ELSE 'invalid_utf8' END AS reason, octet_length(value)::INTEGER AS size
FROM topic_log WHERE value IS NULL OR try(decode(value)) IS NULL
