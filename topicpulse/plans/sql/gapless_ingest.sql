-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH kw AS (
  SELECT query_id, i::INTEGER AS position, parts[i + 1] AS topic
  FROM (SELECT query_id, string_split(query, ' OR ') AS parts FROM keyword_queries), LATERAL (SELECT unnest(range(len(parts))) AS i)),
accepted AS (
  SELECT query_id, post_id, min(poll_id) AS poll_id, arg_min(text, poll_id) AS text
  FROM posts JOIN search_polls USING (poll_id) WHERE status = 'ok' AND posts.lang = 'en' AND text IS NOT NULL GROUP BY ALL)
SELECT query_id, poll_id, topic, post_id FROM accepted JOIN kw USING (query_id)
WHERE contains(regexp_replace(lower(replace(text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), topic)
