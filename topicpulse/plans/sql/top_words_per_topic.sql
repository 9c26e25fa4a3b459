-- DuckDB SQL over the landed tables (one view per table) stating the job's expected rows.
-- Lower-casing follows Java's full Unicode rules: İ becomes i + U+0307 and a word-final Σ becomes ς.
WITH posts1 AS (
  SELECT post_id, author, text, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, poll_id DESC) AS rn
    FROM posts WHERE lang = 'en' AND text IS NOT NULL) WHERE rn = 1),
kw AS (
  SELECT i::INTEGER AS position, parts[i + 1] AS topic
  FROM (SELECT string_split(query, ' OR ') AS parts FROM keyword_queries WHERE query_id = 1), LATERAL (SELECT unnest(range(len(parts))) AS i)),
entries AS (
  SELECT list_name, line AS word, CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END AS polarity
  FROM word_lists WHERE line <> '' AND list_name IN ('positive', 'negative')),
lexicon AS (SELECT word, min(polarity)::INTEGER AS polarity FROM entries GROUP BY word),
toks AS (
  SELECT post_id, unnest(range(len(parts)))::INTEGER AS position, unnest(parts) AS token
  FROM (SELECT post_id, string_split(text, ' ') AS parts FROM posts1)),
hits AS (
  SELECT t.post_id, t.position, t.token, l.word, l.polarity FROM toks t JOIN lexicon l ON regexp_replace(lower(replace(t.token, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') = l.word),
routed AS (
  SELECT k.topic, k.position AS kpos, p.post_id, p.author, p.text, p.created_at FROM posts1 p JOIN kw k ON contains(regexp_replace(lower(replace(p.text, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), k.topic))
SELECT topic, rank::INTEGER AS rank, word, polarity, hits FROM (
  SELECT topic, word, polarity, hits, row_number() OVER (PARTITION BY topic ORDER BY hits DESC, word ASC) AS rank
  FROM (SELECT r.topic, h.word, h.polarity, count(*) AS hits FROM routed r JOIN hits h USING (post_id) GROUP BY ALL)) WHERE rank <= 20
