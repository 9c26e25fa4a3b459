-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH kw AS (
  SELECT i::INTEGER AS position, parts[i + 1] AS topic
  FROM (SELECT string_split(query, ' OR ') AS parts FROM keyword_queries WHERE query_id = 1), LATERAL (SELECT unnest(range(len(parts))) AS i)),
rounds AS (SELECT poll_id FROM search_polls WHERE query_id = 1 AND status = 'ok'),
rmax AS (SELECT r.poll_id, max(p.post_id) FILTER (WHERE p.lang = 'en') AS round_max FROM rounds r LEFT JOIN posts p USING (poll_id) GROUP BY r.poll_id),
cur AS (SELECT poll_id, coalesce(max(round_max) OVER (ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cursor FROM rmax),
acc AS (SELECT DISTINCT p.poll_id, p.post_id, p.text FROM posts p JOIN cur c USING (poll_id) WHERE p.lang = 'en' AND p.text IS NOT NULL AND (c.cursor = 0 OR p.post_id > c.cursor))
SELECT a.poll_id, k.topic, a.post_id FROM acc a JOIN kw k ON contains(regexp_replace(lower(replace(a.text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), k.topic)
