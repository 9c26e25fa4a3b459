-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH kw AS (
  SELECT i::INTEGER AS position, parts[i + 1] AS topic
  FROM (SELECT string_split(query, ' OR ') AS parts FROM keyword_queries WHERE query_id = (SELECT query_id FROM search_polls WHERE poll_id = 1)),
       LATERAL (SELECT unnest(range(len(parts))) AS i)),
rp AS (SELECT DISTINCT post_id, text FROM posts WHERE poll_id = 1 AND lang = 'en' AND text IS NOT NULL)
SELECT k.topic, rp.post_id, rp.text FROM rp JOIN kw k ON contains(regexp_replace(lower(replace(rp.text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), k.topic)
