-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
SELECT DISTINCT topic, "partition", "offset", decode(value) AS text, "timestamp" AS ts
FROM (SELECT * FROM topic_log WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL)
