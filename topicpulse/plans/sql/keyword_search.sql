-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH kw AS (
  SELECT i::INTEGER AS position, parts[i + 1] AS topic
  FROM (SELECT string_split(query, ' OR ') AS parts FROM keyword_queries WHERE query_id = 1), LATERAL (SELECT unnest(range(len(parts))) AS i))
SELECT DISTINCT p.post_id FROM posts p WHERE p.text IS NOT NULL AND EXISTS (SELECT 1 FROM kw WHERE contains(regexp_replace(lower(replace(p.text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), kw.topic))
