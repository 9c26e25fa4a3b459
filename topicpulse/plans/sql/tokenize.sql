-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH posts1 AS (
  SELECT post_id, author, text, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, poll_id DESC) AS rn
    FROM posts WHERE lang = 'en' AND text IS NOT NULL) WHERE rn = 1),
toks AS (
  SELECT post_id, unnest(range(len(parts)))::INTEGER AS position, unnest(parts) AS token
  FROM (SELECT post_id, string_split(text, ' ') AS parts FROM posts1))
SELECT post_id, position, token, regexp_replace(lower(replace(token, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS word FROM toks WHERE token <> ''
