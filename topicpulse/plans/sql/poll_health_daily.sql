-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH d AS (SELECT *, (started_at AT TIME ZONE 'UTC')::DATE AS day FROM search_polls)
SELECT d.day, d.query_id, count(*) AS polls, count(*) FILTER (WHERE status = 'ok') AS ok,
  count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited, count(*) FILTER (WHERE status = 'error') AS errors,
  coalesce(max(l.landed_rows), 0) AS landed_rows, coalesce(max(l.distinct_posts), 0) AS distinct_posts
FROM d LEFT JOIN (SELECT d2.day, d2.query_id, count(*) AS landed_rows, count(DISTINCT p.post_id) AS distinct_posts FROM posts p JOIN d d2 USING (poll_id) GROUP BY ALL) l
  ON l.day = d.day AND l.query_id = d.query_id
GROUP BY d.day, d.query_id
