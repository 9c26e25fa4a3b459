-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH rounds AS (SELECT poll_id FROM search_polls WHERE query_id = 1 AND status = 'ok'),
rmax AS (SELECT r.poll_id, max(p.post_id) FILTER (WHERE p.lang = 'en') AS round_max FROM rounds r LEFT JOIN posts p USING (poll_id) GROUP BY r.poll_id),
cur AS (SELECT poll_id, coalesce(max(round_max) OVER (ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cursor FROM rmax)
SELECT DISTINCT p.post_id, p.poll_id, c.cursor, p.created_at
FROM posts p JOIN cur c USING (poll_id)
WHERE p.lang = 'en' AND p.post_id <= c.cursor
  AND NOT EXISTS (SELECT 1 FROM posts q JOIN rounds r USING (poll_id) WHERE q.post_id = p.post_id AND q.poll_id < p.poll_id)
