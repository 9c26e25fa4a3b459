-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH kwall AS (
  SELECT query_id, i::INTEGER AS position, parts[i + 1] AS topic
  FROM (SELECT query_id, string_split(query, ' OR ') AS parts FROM keyword_queries), LATERAL (SELECT unnest(range(len(parts))) AS i))
SELECT query_id, position, topic,
  topic <> regexp_replace(lower(replace(topic, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS has_upper,
  (starts_with(topic, ' ') OR ends_with(topic, ' ')) AS edge_space,
  position > min(position) OVER (PARTITION BY query_id, topic) AS "repeat",
  topic = '' AS empty
FROM kwall
