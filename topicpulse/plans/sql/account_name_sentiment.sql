-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH posts1 AS (
  SELECT post_id, author, text, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, poll_id DESC) AS rn
    FROM posts WHERE lang = 'en' AND text IS NOT NULL) WHERE rn = 1),
kw AS (
  SELECT DISTINCT regexp_replace(lower(replace(author, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS topic FROM posts WHERE author <> ''),
entries AS (
  SELECT list_name, line AS word, CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END AS polarity
  FROM word_lists WHERE line <> '' AND list_name IN ('positive', 'negative')),
lexicon AS (SELECT word, min(polarity)::INTEGER AS polarity FROM entries GROUP BY word),
toks AS (
  SELECT post_id, unnest(range(len(parts)))::INTEGER AS position, unnest(parts) AS token
  FROM (SELECT post_id, string_split(text, ' ') AS parts FROM posts1)),
hits AS (
  SELECT t.post_id, t.position, t.token, l.word, l.polarity FROM toks t JOIN lexicon l ON regexp_replace(lower(replace(t.token, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') = l.word),
scores AS (
  SELECT p.post_id,
         count(h.word) FILTER (WHERE h.polarity = 1) AS pos,
         count(h.word) FILTER (WHERE h.polarity = -1) AS neg,
         coalesce(string_agg(h.token, ' ' ORDER BY h.position), '') AS words
  FROM posts1 p LEFT JOIN hits h USING (post_id) GROUP BY p.post_id),
lowered AS (
  SELECT post_id, regexp_replace(lower(replace(text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS text FROM posts1),
routed AS (SELECT k.topic, p.post_id FROM lowered p JOIN kw k ON contains(p.text, k.topic))
SELECT topic, count(*) AS copies, sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg
FROM routed JOIN scores USING (post_id) GROUP BY topic
