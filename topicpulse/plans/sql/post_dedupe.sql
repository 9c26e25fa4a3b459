-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
SELECT post_id,
  first(author ORDER BY fetched_at DESC, poll_id DESC) AS author,
  first(lang ORDER BY fetched_at DESC, poll_id DESC) AS lang,
  first(text ORDER BY fetched_at DESC, poll_id DESC) AS text,
  first(created_at ORDER BY fetched_at DESC, poll_id DESC) AS created_at,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  count(DISTINCT poll_id) AS polls, count(*) AS "rows"
FROM posts GROUP BY post_id
