-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH posts1 AS (
  SELECT post_id, author, text, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, poll_id DESC) AS rn
    FROM posts WHERE lang = 'en' AND text IS NOT NULL) WHERE rn = 1),
kw AS (
  SELECT i::INTEGER AS position, parts[i + 1] AS topic
  FROM (SELECT string_split(query, ' OR ') AS parts FROM keyword_queries WHERE query_id = 1), LATERAL (SELECT unnest(range(len(parts))) AS i)),
routed AS (
  SELECT k.topic, k.position AS kpos, p.post_id, p.author, p.text, p.created_at FROM posts1 p JOIN kw k ON contains(regexp_replace(lower(replace(p.text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), k.topic))
SELECT a.topic AS keyword_a, b.topic AS keyword_b, count(DISTINCT a.post_id) AS posts
FROM (SELECT DISTINCT post_id, topic FROM routed) a JOIN (SELECT DISTINCT post_id, topic FROM routed) b ON a.post_id = b.post_id AND a.topic < b.topic
GROUP BY ALL
