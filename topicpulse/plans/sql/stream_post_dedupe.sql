-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
SELECT post_id, first(poll_id ORDER BY fetched_at, poll_id) AS poll_id, min(fetched_at) AS fetched_at,
  first(author ORDER BY fetched_at, poll_id) AS author, first(lang ORDER BY fetched_at, poll_id) AS lang,
  first(text ORDER BY fetched_at, poll_id) AS text, first(created_at ORDER BY fetched_at, poll_id) AS created_at
FROM posts GROUP BY post_id
