-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
  count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS repeats,
  count(DISTINCT "offset") FILTER (WHERE value IS NULL) AS null_values, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_log GROUP BY ALL
