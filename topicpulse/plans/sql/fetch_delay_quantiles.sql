-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH firsts AS (
  SELECT post_id, first(poll_id ORDER BY fetched_at, poll_id) AS poll_id, min(fetched_at) AS fetched, first(created_at) AS created FROM posts GROUP BY post_id),
d AS (SELECT s.query_id, (epoch_us(f.fetched) - epoch_us(f.created))::DOUBLE / 1e6 AS delay FROM firsts f JOIN search_polls s USING (poll_id)),
r AS (SELECT query_id, delay, count(*) OVER (PARTITION BY query_id ORDER BY delay RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below, count(*) OVER (PARTITION BY query_id) AS n FROM d)
SELECT query_id, max(n) AS posts,
  min(delay) FILTER (WHERE at_or_below * 100 >= n * 50) AS p50,
  min(delay) FILTER (WHERE at_or_below * 100 >= n * 90) AS p90,
  min(delay) FILTER (WHERE at_or_below * 100 >= n * 99) AS p99,
  max(delay) AS max_delay
FROM r GROUP BY query_id
