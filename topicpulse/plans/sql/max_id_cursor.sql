-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
SELECT greatest(coalesce(max(post_id) FILTER (WHERE lang = 'en'), 0), 0)::BIGINT AS max_id FROM posts
