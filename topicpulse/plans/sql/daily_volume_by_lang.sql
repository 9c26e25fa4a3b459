-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, lang, count(DISTINCT post_id) AS posts, count(*) AS "rows" FROM posts GROUP BY ALL
